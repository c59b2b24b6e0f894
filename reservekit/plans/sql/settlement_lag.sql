WITH ledger AS (SELECT DISTINCT * FROM claim_transactions),
c AS (SELECT DISTINCT claim_id, report_date, line_of_business FROM claims),
first_close AS (
    SELECT claim_id, min(transaction_date) AS first_close FROM ledger
    WHERE transaction_type = 'CLOSE' GROUP BY claim_id
),
lags AS (
    SELECT c.line_of_business, datediff('day', c.report_date, f.first_close) AS lag
    FROM c JOIN first_close AS f USING (claim_id)
)
SELECT line_of_business, count(*) AS claims, CAST(median(lag) AS DOUBLE) AS median_lag_days
FROM lags GROUP BY line_of_business
