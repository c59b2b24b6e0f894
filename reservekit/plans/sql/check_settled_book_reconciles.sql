WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, last AS (
    SELECT claim_id, arg_max(transaction_type, transaction_id) AS last_type FROM ledger GROUP BY claim_id
), totals AS (
    SELECT claim_id, CAST(sum(CAST(paid_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS paid_total,
           CAST(sum(CAST(case_reserve_change AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS reserve_total
    FROM ledger GROUP BY claim_id
)
SELECT t.claim_id, t.paid_total, t.reserve_total, CAST(u.ultimate_loss AS DECIMAL(18,2)) AS ultimate_loss
FROM totals AS t JOIN last USING (claim_id) JOIN claims_truth AS u USING (claim_id)
WHERE last.last_type = 'CLOSE'
  AND (t.paid_total <> CAST(u.ultimate_loss AS DECIMAL(18,2)) OR t.reserve_total <> 0)
