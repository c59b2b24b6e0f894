WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
SELECT transaction_id, line_of_business, CAST(accident_year AS INTEGER) AS accident_year,
       CAST(transaction_year - accident_year + 1 AS INTEGER) AS development_age,
       'paid' AS measure, CAST(paid_amount AS DECIMAL(18,2)) AS amount
FROM ledger
UNION ALL
SELECT transaction_id, line_of_business, CAST(accident_year AS INTEGER),
       CAST(transaction_year - accident_year + 1 AS INTEGER), 'incurred',
       CAST(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2)) AS DECIMAL(18,2))
FROM ledger
