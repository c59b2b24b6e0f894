WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, running AS (
    SELECT transaction_id, claim_id, paid_amount,
           sum(CAST(case_reserve_change AS DECIMAL(18,2))) OVER (
               PARTITION BY claim_id ORDER BY transaction_date, transaction_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS case_reserve
    FROM ledger
)
SELECT transaction_id, claim_id, 'negative_reserve' AS reason FROM running WHERE case_reserve < 0
UNION ALL
SELECT transaction_id, claim_id, 'negative_payment' FROM running WHERE paid_amount < 0
