WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
SELECT transaction_id, claim_id,
       CAST(sum(CAST(paid_amount AS DECIMAL(18,2))) OVER w AS DECIMAL(18,2)) AS paid_to_date,
       CAST(sum(CAST(case_reserve_change AS DECIMAL(18,2))) OVER w AS DECIMAL(18,2)) AS case_reserve,
       CAST(sum(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2))) OVER w AS DECIMAL(18,2)) AS incurred_to_date
FROM ledger
WINDOW w AS (PARTITION BY claim_id ORDER BY transaction_date, transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
