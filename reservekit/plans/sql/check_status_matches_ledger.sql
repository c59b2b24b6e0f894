WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, c AS (SELECT DISTINCT claim_id, status, closed_date FROM claims),
last AS (
    SELECT claim_id, arg_max(transaction_type, transaction_id) AS last_type,
           arg_max(transaction_date, transaction_id) AS last_date
    FROM ledger GROUP BY claim_id
), j AS (SELECT * FROM c JOIN last USING (claim_id))
SELECT claim_id, 'status' AS reason FROM j WHERE (status = 'Closed') <> (last_type = 'CLOSE')
UNION ALL
SELECT claim_id, 'closed_date' FROM j
WHERE (status = 'Closed' AND closed_date IS DISTINCT FROM last_date)
   OR (status IS DISTINCT FROM 'Closed' AND closed_date IS NOT NULL)
