WITH holder AS (SELECT policy_id, max_by(policy_holder_id, created_at) AS policy_holder_id FROM policies GROUP BY policy_id),
incurred AS (
    SELECT claim_id, sum(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2))) AS amount
    FROM (SELECT DISTINCT * FROM claim_transactions) GROUP BY claim_id
),
claim AS (
    SELECT DISTINCT claim_id, policy_id, policy_holder_id, lower(trim(line_of_business)) AS line, accident_date,
           coalesce(amount, 0) AS amount
    FROM claims JOIN holder USING (policy_id) LEFT JOIN incurred USING (claim_id)
)
SELECT a.claim_id, b.claim_id AS other_claim_id, a.policy_holder_id, a.policy_id = b.policy_id AS same_policy,
       CAST(abs(a.accident_date - b.accident_date) AS INTEGER) AS days_apart,
       a.amount AS incurred_to_date, b.amount AS other_incurred_to_date
FROM claim AS a JOIN claim AS b
  ON a.policy_holder_id = b.policy_holder_id AND a.line = b.line AND a.claim_id < b.claim_id
 AND abs(a.accident_date - b.accident_date) <= 3
