WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, to_date AS (
    SELECT line_of_business,
           CAST(sum(CAST(paid_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS paid_to_date,
           CAST(sum(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS incurred_to_date
    FROM ledger GROUP BY line_of_business
), ult AS (
    SELECT line_of_business, CAST(sum(CAST(ultimate_loss AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS true_ultimate_loss
    FROM claims_truth GROUP BY line_of_business
)
SELECT coalesce(d.line_of_business, u.line_of_business) AS line_of_business,
       d.paid_to_date, d.incurred_to_date, u.true_ultimate_loss,
       CAST(d.paid_to_date AS DOUBLE) / nullif(CAST(u.true_ultimate_loss AS DOUBLE), 0) AS paid_share,
       CAST(d.incurred_to_date AS DOUBLE) / nullif(CAST(u.true_ultimate_loss AS DOUBLE), 0) AS incurred_share
FROM to_date AS d FULL OUTER JOIN ult AS u ON d.line_of_business IS NOT DISTINCT FROM u.line_of_business
