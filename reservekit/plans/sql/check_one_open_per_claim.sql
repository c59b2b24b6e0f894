WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, c AS (SELECT DISTINCT claim_id, report_date FROM claims),
opens AS (
    SELECT c.claim_id, count(l.transaction_id) AS n
    FROM c LEFT JOIN ledger AS l
      ON l.claim_id = c.claim_id AND l.transaction_type = 'OPEN' AND l.transaction_date = c.report_date
    GROUP BY c.claim_id
)
SELECT claim_id, 'open_count' AS reason FROM opens WHERE n <> 1
UNION ALL
SELECT DISTINCT claim_id, 'no_claim' FROM ledger WHERE claim_id NOT IN (SELECT claim_id FROM c)
