SELECT claim_id, policy_id, accident_date, report_date,
       CAST(accident_year AS INTEGER) AS accident_year, line_of_business, state,
       status AS claim_status, closed_date,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM claims
