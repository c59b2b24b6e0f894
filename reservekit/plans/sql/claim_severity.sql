WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, cells AS (
    SELECT line_of_business, CAST(accident_year AS INTEGER) AS accident_year,
           count(DISTINCT claim_id) AS claims,
           CAST(sum(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS incurred_to_date
    FROM ledger GROUP BY line_of_business, accident_year
)
SELECT line_of_business, accident_year, claims, incurred_to_date,
       CAST(incurred_to_date AS DOUBLE) / claims AS severity
FROM cells
