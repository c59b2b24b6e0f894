SELECT claim_id, policy_id, accident_date, report_date,
       CAST(accident_year AS INTEGER) AS accident_year, line_of_business, is_reported,
       CAST(ultimate_loss AS DECIMAL(18,2)) AS ultimate_loss,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM claims_truth
