SELECT 'policies' AS table_name, 'line_of_business' AS column_name, line_of_business AS value, count(*) AS rows
FROM policies WHERE line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') GROUP BY line_of_business
UNION ALL SELECT 'claims', 'line_of_business', line_of_business, count(*) FROM claims WHERE line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') GROUP BY line_of_business
UNION ALL SELECT 'claim_transactions', 'line_of_business', line_of_business, count(*) FROM claim_transactions WHERE line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') GROUP BY line_of_business
UNION ALL SELECT 'claims_truth', 'line_of_business', line_of_business, count(*) FROM claims_truth WHERE line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability') GROUP BY line_of_business
UNION ALL SELECT 'claims', 'status', status, count(*) FROM claims WHERE status NOT IN ('Open', 'Closed', 'Reopened') GROUP BY status
UNION ALL SELECT 'claim_transactions', 'transaction_type', transaction_type, count(*) FROM claim_transactions WHERE transaction_type NOT IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN') GROUP BY transaction_type
