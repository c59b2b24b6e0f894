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
),
ledger AS (
    SELECT DISTINCT transaction_id, claim_id, line_of_business, CAST(accident_year AS INTEGER) AS year,
           CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2)) AS incurred
    FROM claim_transactions
),
due AS (
    SELECT line_of_business, CAST(year(effective_date) + k AS INTEGER) AS year, k < active_years AS kept
    FROM exposure, generate_series(1, active_years) AS g(k)
    WHERE k < active_years OR is_lapsed
),
labels AS (
    SELECT line_of_business AS label, false AS is_total, line_of_business AS line FROM premium
    UNION SELECT line_of_business, false, line_of_business FROM ledger
    UNION SELECT line_of_business, false, line_of_business FROM due
    UNION SELECT 'All lines', true, NULL
),
p AS (
    SELECT label, is_total, earned_year AS year, sum(earned_premium) AS earned_premium, sum(earned_days) / 365.0 AS exposure_years
    FROM labels JOIN premium ON is_total OR line_of_business IS NOT DISTINCT FROM line GROUP BY ALL
),
c AS (
    SELECT label, is_total, year, count(DISTINCT claim_id) AS claims, sum(incurred) AS incurred_to_date
    FROM labels JOIN ledger ON is_total OR line_of_business IS NOT DISTINCT FROM line GROUP BY ALL
),
r AS (
    SELECT label, is_total, year, count(*) AS renewals_due, count(*) FILTER (kept) AS renewals_kept
    FROM labels JOIN due ON is_total OR line_of_business IS NOT DISTINCT FROM line GROUP BY ALL
),
keys AS (
    SELECT label, is_total, year FROM p UNION SELECT label, is_total, year FROM c UNION SELECT label, is_total, year FROM r
)
SELECT k.label AS line_of_business, k.year, CAST(earned_premium AS DECIMAL(18,2)) AS earned_premium,
       CAST(exposure_years AS DOUBLE) AS exposure_years, claims,
       CAST(incurred_to_date AS DECIMAL(18,2)) AS incurred_to_date, renewals_due, renewals_kept,
       CAST(incurred_to_date AS DOUBLE) / nullif(CAST(earned_premium AS DOUBLE), 0) AS loss_ratio,
       claims / nullif(CAST(exposure_years AS DOUBLE), 0) AS frequency,
       CAST(incurred_to_date AS DOUBLE) / nullif(claims, 0) AS severity,
       renewals_kept / nullif(renewals_due, 0) AS persistency
FROM keys AS k
LEFT JOIN p ON p.label IS NOT DISTINCT FROM k.label AND p.is_total = k.is_total AND p.year = k.year
LEFT JOIN c ON c.label IS NOT DISTINCT FROM k.label AND c.is_total = k.is_total AND c.year = k.year
LEFT JOIN r ON r.label IS NOT DISTINCT FROM k.label AND r.is_total = k.is_total AND r.year = k.year
