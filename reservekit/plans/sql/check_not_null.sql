SELECT * FROM (
    SELECT 'policies' AS table_name, 'policy_id' AS column_name, count(*) FILTER (WHERE policy_id IS NULL) AS null_rows FROM policies
    UNION ALL SELECT 'policies', 'effective_date', count(*) FILTER (WHERE effective_date IS NULL) FROM policies
    UNION ALL SELECT 'policies', 'line_of_business', count(*) FILTER (WHERE line_of_business IS NULL) FROM policies
    UNION ALL SELECT 'policies', 'state', count(*) FILTER (WHERE state IS NULL) FROM policies
    UNION ALL SELECT 'policies', 'annual_premium', count(*) FILTER (WHERE annual_premium IS NULL) FROM policies
    UNION ALL SELECT 'claims', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claims
    UNION ALL SELECT 'claims', 'policy_id', count(*) FILTER (WHERE policy_id IS NULL) FROM claims
    UNION ALL SELECT 'claims', 'accident_date', count(*) FILTER (WHERE accident_date IS NULL) FROM claims
    UNION ALL SELECT 'claims', 'report_date', count(*) FILTER (WHERE report_date IS NULL) FROM claims
    UNION ALL SELECT 'claims', 'line_of_business', count(*) FILTER (WHERE line_of_business IS NULL) FROM claims
    UNION ALL SELECT 'claims', 'status', count(*) FILTER (WHERE status IS NULL) FROM claims
    UNION ALL SELECT 'claim_transactions', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM claim_transactions
    UNION ALL SELECT 'claim_transactions', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claim_transactions
    UNION ALL SELECT 'claim_transactions', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM claim_transactions
    UNION ALL SELECT 'claim_transactions', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM claim_transactions
    UNION ALL SELECT 'claim_transactions', 'line_of_business', count(*) FILTER (WHERE line_of_business IS NULL) FROM claim_transactions
    UNION ALL SELECT 'claims_truth', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claims_truth
    UNION ALL SELECT 'claims_truth', 'ultimate_loss', count(*) FILTER (WHERE ultimate_loss IS NULL) FROM claims_truth
) WHERE null_rows > 0
