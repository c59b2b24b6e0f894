SELECT policy_id, policy_holder_id, effective_date, line_of_business, state,
       CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium,
       CAST(years_to_lapse AS INTEGER) AS years_to_lapse,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM policies
