WITH reported AS (SELECT DISTINCT claim_id FROM claims_truth WHERE is_reported),
ids AS (SELECT DISTINCT claim_id FROM claims)
SELECT DISTINCT * FROM (
    SELECT claim_id AS key_value, 'claim_after_valuation' AS reason FROM claims WHERE report_date > DATE '2025-12-31'
    UNION ALL
    SELECT transaction_id, 'transaction_after_valuation' FROM claim_transactions WHERE transaction_date > DATE '2025-12-31'
    UNION ALL
    SELECT claim_id, 'claim_not_in_truth' FROM ids WHERE claim_id NOT IN (SELECT claim_id FROM reported)
    UNION ALL
    SELECT claim_id, 'truth_not_in_claims' FROM reported WHERE claim_id NOT IN (SELECT claim_id FROM ids)
)
