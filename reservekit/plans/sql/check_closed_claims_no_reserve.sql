WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, closed AS (SELECT DISTINCT claim_id FROM claims WHERE status = 'Closed'),
bal AS (
    SELECT claim_id, CAST(sum(CAST(case_reserve_change AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS reserve_balance
    FROM ledger GROUP BY claim_id
)
SELECT claim_id, reserve_balance FROM bal WHERE claim_id IN (SELECT claim_id FROM closed) AND reserve_balance <> 0
