SELECT policy_id, policy_holder_id, effective_date, line_of_business, state,
       annual_premium, years_to_lapse, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY created_at DESC) AS rn
    FROM policies
) WHERE rn = 1
