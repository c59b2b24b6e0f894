WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY created_at DESC) AS rn FROM policies) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC) AS rn FROM claims) WHERE rn = 1),
t AS (SELECT DISTINCT * FROM claim_transactions),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM policy_updates) WHERE rn = 1)
SELECT 'policies' AS table_name, (SELECT count(*) FROM policies) AS rows_read,
       (SELECT count(*) FROM p WHERE line_of_business IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')) AS rows_written,
       (SELECT count(*) FROM p WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')) AS rows_quarantined
UNION ALL SELECT 'policy_updates', (SELECT count(*) FROM policy_updates),
       (SELECT count(*) FROM u WHERE line_of_business IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')),
       (SELECT count(*) FROM u WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability'))
UNION ALL SELECT 'claims', (SELECT count(*) FROM claims),
       (SELECT count(*) FROM c WHERE line_of_business IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') AND status IN ('Open', 'Closed', 'Reopened')),
       (SELECT count(*) FROM c WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') OR status IS NULL OR status NOT IN ('Open', 'Closed', 'Reopened'))
UNION ALL SELECT 'claim_transactions', (SELECT count(*) FROM claim_transactions),
       (SELECT count(*) FROM t WHERE line_of_business IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') AND transaction_type IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN')),
       (SELECT count(*) FROM t WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') OR transaction_type IS NULL OR transaction_type NOT IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN'))
UNION ALL SELECT 'claims_truth', (SELECT count(*) FROM claims_truth),
       (SELECT count(*) FROM claims_truth WHERE line_of_business IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')),
       (SELECT count(*) FROM claims_truth WHERE line_of_business IS NULL OR line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability'))
