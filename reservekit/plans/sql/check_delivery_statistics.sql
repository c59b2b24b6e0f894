WITH landed AS (
    SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m, transaction_id, line_of_business, paid_amount
    FROM claim_transactions
),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM landed),
monthly AS (
    SELECT m, count(transaction_id) AS row_count, count(transaction_id) - count(DISTINCT transaction_id) AS repeated_rows,
           count(transaction_id) FILTER (line_of_business IS NULL) AS null_lines,
           coalesce(sum(CAST(paid_amount AS DECIMAL(18,2))), 0) AS paid_amount
    FROM months LEFT JOIN landed USING (m) GROUP BY m
),
long AS (
    SELECT m, 'row_count' AS measure, CAST(row_count AS DOUBLE) AS value FROM monthly
    UNION ALL SELECT m, 'repeated_rows', CAST(repeated_rows AS DOUBLE) FROM monthly
    UNION ALL SELECT m, 'null_lines', CAST(null_lines AS DOUBLE) FROM monthly
    UNION ALL SELECT m, 'paid_amount', CAST(paid_amount AS DOUBLE) FROM monthly
),
stated AS (
    SELECT *, CASE WHEN count(*) OVER w = 12 THEN avg(value) OVER w END AS expected,
           CASE WHEN count(*) OVER w = 12 THEN stddev_samp(value) OVER w END AS deviation
    FROM long WINDOW w AS (PARTITION BY measure ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT m AS delivery_month, measure, value, expected, deviation,
       coalesce(abs(value - expected) > 3 * deviation, false) AS is_unusual
FROM stated
