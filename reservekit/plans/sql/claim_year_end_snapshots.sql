WITH ledger AS (SELECT DISTINCT * FROM claim_transactions),
year_ends AS (
    SELECT make_date(CAST(y AS BIGINT), 12, 31) AS valuation_date
    FROM (SELECT unnest(range(min(transaction_year), max(transaction_year) + 1)) AS y FROM ledger)
)
SELECT valuation_date, claim_id,
       coalesce(max_by(CASE transaction_type WHEN 'OPEN' THEN 'Open' WHEN 'CLOSE' THEN 'Closed' ELSE 'Reopened' END,
                       (transaction_date, transaction_id))
                FILTER (transaction_type IN ('OPEN', 'CLOSE', 'REOPEN')), 'Open') AS claim_status,
       sum(CAST(paid_amount AS DECIMAL(18,2))) AS paid_to_date,
       sum(CAST(case_reserve_change AS DECIMAL(18,2))) AS case_reserve,
       sum(CAST(paid_amount AS DECIMAL(18,2)) + CAST(case_reserve_change AS DECIMAL(18,2))) AS incurred_to_date
FROM year_ends JOIN ledger ON transaction_date <= valuation_date
GROUP BY valuation_date, claim_id
