SELECT CAST(max(transaction_year) AS INTEGER) AS valuation_year,
       CAST(min(accident_year) AS INTEGER) AS first_accident_year
FROM claim_transactions
