WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
SELECT transaction_id, row_number() OVER (ORDER BY claim_id, transaction_date, transaction_id) AS row_key
FROM ledger
