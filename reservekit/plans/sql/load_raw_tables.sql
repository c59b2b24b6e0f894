SELECT 'policies' AS table_name, count(*) AS rows_loaded, 10 AS n_columns, 1 AS partitions FROM policies
UNION ALL SELECT 'claims', count(*), 12, CAST(count(DISTINCT accident_year) AS INTEGER) FROM claims
UNION ALL SELECT 'claim_transactions', count(*), 12, CAST(count(DISTINCT transaction_year) AS INTEGER) FROM claim_transactions
UNION ALL SELECT 'claims_truth', count(*), 11, CAST(count(DISTINCT accident_year) AS INTEGER) FROM claims_truth
UNION ALL SELECT 'policy_updates', count(*), 9, 1 FROM policy_updates
