SELECT 'claims.claim_id' AS relation, claim_id AS orphan_value, count(*) AS rows FROM claims
WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims_truth WHERE claim_id IS NOT NULL) GROUP BY claim_id
UNION ALL SELECT 'claims.policy_id', policy_id, count(*) FROM claims
WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL) GROUP BY policy_id
UNION ALL SELECT 'claim_transactions.claim_id', claim_id, count(*) FROM claim_transactions
WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL) GROUP BY claim_id
UNION ALL SELECT 'policy_updates.policy_id', policy_id, count(*) FROM policy_updates
WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL) GROUP BY policy_id
