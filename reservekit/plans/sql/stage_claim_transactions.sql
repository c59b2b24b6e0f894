SELECT transaction_id, claim_id, transaction_date,
       CAST(transaction_year AS INTEGER) AS transaction_year, transaction_type,
       CAST(paid_amount AS DECIMAL(18,2)) AS paid_amount,
       CAST(case_reserve_change AS DECIMAL(18,2)) AS case_reserve_change,
       CAST(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS incurred_change,
       CAST(accident_year AS INTEGER) AS accident_year, line_of_business,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM claim_transactions
