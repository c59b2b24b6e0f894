WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, c AS (SELECT DISTINCT claim_id, accident_date, report_date FROM claims)
SELECT DISTINCT * FROM (
    SELECT claim_id, CAST(NULL AS BIGINT) AS transaction_id, 'report_before_accident' AS reason
    FROM c WHERE report_date < accident_date
    UNION ALL
    SELECT l.claim_id, l.transaction_id, 'transaction_before_report'
    FROM ledger AS l JOIN c USING (claim_id) WHERE l.transaction_date < c.report_date
)
