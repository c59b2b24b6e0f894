WITH ledger AS (SELECT DISTINCT * FROM claim_transactions),
years AS (
    SELECT unnest(range(2000, 2100)) AS y
),
bounds AS (
    SELECT min(year(transaction_date)) AS first_event, max(year(transaction_date)) AS last_event,
           max(year(created_at AT TIME ZONE 'UTC')) AS last_arrival
    FROM ledger
),
views AS (
    SELECT make_date(v.y, 12, 31) AS valuation_date, make_date(k.y, 12, 31) AS known_date
    FROM years AS v, years AS k, bounds
    WHERE v.y BETWEEN first_event AND last_event AND k.y BETWEEN v.y AND last_arrival
),
rows AS (
    SELECT v.*, l.line_of_business, CAST(paid_amount AS DECIMAL(18,2)) AS paid,
           CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2)) AS incurred
    FROM views AS v JOIN ledger AS l
      ON l.transaction_date <= v.valuation_date
     AND l.created_at AT TIME ZONE 'UTC' < CAST(v.known_date + 1 AS TIMESTAMP)
),
totals AS (
    SELECT valuation_date, known_date, line_of_business, count(*) AS transactions, sum(paid) AS paid_to_date,
           sum(incurred) AS incurred_to_date
    FROM rows GROUP BY ALL
    UNION ALL
    SELECT valuation_date, known_date, 'All lines', count(*), sum(paid), sum(incurred) FROM rows GROUP BY ALL
)
SELECT t.*, t.incurred_to_date - coalesce(f.incurred_to_date, 0) AS restated
FROM totals AS t LEFT JOIN totals AS f
  ON f.valuation_date = t.valuation_date AND f.known_date = t.valuation_date
 AND f.line_of_business IS NOT DISTINCT FROM t.line_of_business
