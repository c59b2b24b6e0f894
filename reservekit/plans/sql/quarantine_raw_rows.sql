WITH p AS (SELECT DISTINCT * FROM policies), c AS (SELECT DISTINCT * FROM claims),
t AS (SELECT DISTINCT * FROM claim_transactions)
SELECT 'policies' AS table_name, policy_id AS row_key, 'line_of_business' AS reason FROM p WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')
UNION ALL SELECT 'policies', policy_id, 'state' FROM p WHERE state IS NULL
UNION ALL SELECT 'policies', policy_id, 'annual_premium' FROM p WHERE annual_premium IS NULL OR annual_premium <= 0
UNION ALL SELECT 'claims', claim_id, 'line_of_business' FROM c WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')
UNION ALL SELECT 'claims', claim_id, 'state' FROM c WHERE state IS NULL
UNION ALL SELECT 'claims', claim_id, 'status' FROM c WHERE status IS NULL OR status NOT IN ('Open', 'Closed', 'Reopened')
UNION ALL SELECT 'claims', claim_id, 'report_date' FROM c WHERE report_date < accident_date
UNION ALL SELECT 'claim_transactions', transaction_id, 'line_of_business' FROM t WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')
UNION ALL SELECT 'claim_transactions', transaction_id, 'transaction_type' FROM t WHERE transaction_type IS NULL OR transaction_type NOT IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN')
