WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
SELECT claim_id, max(transaction_id) AS last_transaction_id,
       arg_max(transaction_type, transaction_id) AS last_transaction_type,
       arg_max(transaction_date, transaction_id) AS last_transaction_date,
       coalesce(arg_max(transaction_type, transaction_id) = 'CLOSE', false) AS is_closed
FROM ledger GROUP BY claim_id
