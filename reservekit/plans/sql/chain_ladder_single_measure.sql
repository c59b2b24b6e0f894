WITH ledger AS (
    SELECT DISTINCT * FROM claim_transactions WHERE transaction_year <= 2023 AND accident_year <= 2023
),
amounts AS (
    SELECT CAST(accident_year AS INTEGER) AS ay, CAST(transaction_year - accident_year + 1 AS INTEGER) AS age,
           'paid' AS measure, CAST(paid_amount AS DECIMAL(18,2)) AS amount FROM ledger
    UNION ALL
    SELECT CAST(accident_year AS INTEGER), CAST(transaction_year - accident_year + 1 AS INTEGER), 'incurred',
           CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2)) FROM ledger
),
cells AS (SELECT measure, ay, age, sum(amount) AS amt FROM amounts GROUP BY measure, ay, age),
bounds AS (SELECT CAST(min(accident_year) AS INTEGER) AS f FROM ledger),
spine AS (
    SELECT m.measure, CAST(y.ay AS INTEGER) AS ay, CAST(a.age AS INTEGER) AS age
    FROM bounds AS b
    CROSS JOIN (VALUES ('paid'), ('incurred')) AS m(measure)
    CROSS JOIN generate_series(b.f, 2023) AS y(ay)
    CROSS JOIN generate_series(1, 2023 - y.ay + 1) AS a(age)
),
triangle AS (
    SELECT s.measure, s.ay, s.age,
           sum(coalesce(c.amt, 0)) OVER (PARTITION BY s.measure, s.ay ORDER BY s.age
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM spine AS s LEFT JOIN cells AS c ON c.measure = s.measure AND c.ay = s.ay AND c.age = s.age
),
links AS (
    SELECT f.measure, f.age AS from_age,
           CAST(sum(t.cum) AS DOUBLE) / nullif(CAST(sum(f.cum) AS DOUBLE), 0) AS ata
    FROM triangle AS f JOIN triangle AS t ON t.measure = f.measure AND t.ay = f.ay AND t.age = f.age + 1
    GROUP BY f.measure, f.age
),
cdfs AS (
    SELECT measure, from_age,
           product(ata) OVER (PARTITION BY measure ORDER BY from_age DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
    FROM links
)
SELECT t.measure, t.ay AS accident_year, CAST(t.cum AS DECIMAL(18,2)) AS latest_amount,
       CAST(t.cum AS DOUBLE) * coalesce(c.cdf, 1.0) AS ultimate_loss
FROM triangle AS t LEFT JOIN cdfs AS c ON c.measure = t.measure AND c.from_age = t.age
WHERE t.age = 2023 - t.ay + 1
