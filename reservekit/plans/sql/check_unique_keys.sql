SELECT 'policies' AS table_name, policy_id AS key_value, count(*) AS copies FROM policies WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) > 1
UNION ALL SELECT 'claims', claim_id, count(*) FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
UNION ALL SELECT 'claim_transactions', transaction_id, count(*) FROM claim_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'claims_truth', claim_id, count(*) FROM claims_truth WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
UNION ALL SELECT 'policy_updates', update_id, count(*) FROM policy_updates WHERE update_id IS NOT NULL GROUP BY update_id HAVING count(*) > 1
