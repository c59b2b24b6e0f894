WITH durations AS (
    SELECT c.claim_id, c.line_of_business, min(t.transaction_date) IS NOT NULL AS is_settled,
           greatest(date_diff('day', c.report_date, coalesce(min(t.transaction_date), DATE '2025-12-31')), 0) AS days
    FROM (SELECT DISTINCT claim_id, line_of_business, report_date FROM claims) AS c
    LEFT JOIN claim_transactions AS t
      ON t.claim_id = c.claim_id AND t.transaction_type = 'CLOSE' AND t.transaction_date <= DATE '2025-12-31'
    GROUP BY c.claim_id, c.line_of_business, c.report_date
),
steps AS (
    SELECT s.line_of_business, s.days,
           (SELECT count(*) FROM durations AS d WHERE d.line_of_business = s.line_of_business AND d.days >= s.days) AS at_risk,
           count(*) AS settled
    FROM durations AS s WHERE s.is_settled GROUP BY s.line_of_business, s.days
)
SELECT CAST(line_of_business AS VARCHAR) AS line_of_business, CAST(days AS INTEGER) AS days, at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY line_of_business ORDER BY days) AS open_share
FROM steps
