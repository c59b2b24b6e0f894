SELECT * FROM (VALUES
    ('stg_policies', 'staging', 'view'), ('stg_claims', 'staging', 'view'),
    ('stg_claim_transactions', 'staging', 'view'), ('stg_premiums', 'staging', 'view'),
    ('stg_claims_truth', 'staging', 'view'), ('int_claim_development', 'intermediate', 'view'),
    ('fct_loss_triangle', 'marts', 'table'), ('fct_ata_factors', 'marts', 'table'),
    ('fct_chain_ladder_reserve', 'marts', 'table'), ('fct_reserve_backtest', 'marts', 'table')
) AS t(object_name, layer, kind)
