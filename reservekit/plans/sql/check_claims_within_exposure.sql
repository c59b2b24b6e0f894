WITH current_policies AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY created_at DESC) AS rn
        FROM policies
    ) WHERE rn = 1
),
sized AS (
    SELECT *, 2025 - year(effective_date) + 1 AS max_years
    FROM current_policies WHERE effective_date <= DATE '2025-12-31'
),
windows AS (
    SELECT *,
           CAST(CASE WHEN years_to_lapse IS NULL THEN max_years
                     ELSE least(years_to_lapse, max_years) END AS INTEGER) AS active_years,
           coalesce(years_to_lapse < max_years, false) AS is_lapsed
    FROM sized
),
exposure AS (
    SELECT *,
           CAST(least(CAST(effective_date + to_months(12 * active_years) AS DATE), DATE '2026-01-01')
                - INTERVAL 1 DAY AS DATE) AS exposure_end_date
    FROM windows
),
months AS (
    SELECT e.*, CAST(m.month_start AS DATE) AS earned_period
    FROM exposure AS e,
         generate_series(CAST(date_trunc('month', e.effective_date) AS TIMESTAMP),
                         CAST(e.exposure_end_date AS TIMESTAMP), INTERVAL 1 MONTH) AS m(month_start)
    WHERE e.exposure_end_date >= e.effective_date
),
premium_rows AS (
    SELECT policy_id, earned_period, line_of_business, state, annual_premium,
           CAST(datediff('day', greatest(earned_period, effective_date),
                         least(last_day(earned_period), exposure_end_date)) + 1 AS BIGINT) AS days,
           CAST(round(annual_premium * 100) AS BIGINT) AS cents
    FROM months
),
premiums AS (
    SELECT row_number() OVER (ORDER BY policy_id, earned_period) AS premium_id,
           policy_id, earned_period, CAST(year(earned_period) AS INTEGER) AS earned_year,
           CAST(days AS INTEGER) AS earned_days,
           CAST(sign(cents * days) * ((2 * abs(cents * days) + 365) // 730) AS DECIMAL(20,0)) / 100 AS earned_premium_raw,
           line_of_business, state
    FROM premium_rows
),
premium AS (
    SELECT premium_id, policy_id, earned_period, earned_year, earned_days,
           CAST(earned_premium_raw AS DECIMAL(18,2)) AS earned_premium, line_of_business, state
    FROM premiums
)
, c AS (SELECT DISTINCT claim_id, policy_id, accident_date, accident_year FROM claims)
SELECT DISTINCT * FROM (
    SELECT c.claim_id, 'outside_window' AS reason FROM c JOIN exposure AS e USING (policy_id)
    WHERE c.accident_date < e.effective_date OR c.accident_date > e.exposure_end_date
    UNION ALL
    SELECT claim_id, 'accident_year' FROM c WHERE accident_year <> year(accident_date)
    UNION ALL
    SELECT t.claim_id, 'ultimate' FROM claims_truth AS t
    WHERE t.ultimate_loss <= 0 AND t.claim_id IN (SELECT claim_id FROM c)
)
