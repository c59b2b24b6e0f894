SELECT DISTINCT * FROM claim_transactions
