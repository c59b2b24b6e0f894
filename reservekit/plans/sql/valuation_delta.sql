WITH ledger AS (SELECT DISTINCT * FROM claim_transactions)
, earlier AS (SELECT * FROM ledger WHERE transaction_date <= DATE '2023-12-31'),
later AS (SELECT * FROM ledger WHERE transaction_date <= DATE '2025-12-31')
SELECT 'kept' AS status, (SELECT count(*) FROM (SELECT * FROM earlier INTERSECT ALL SELECT * FROM later)) AS events
UNION ALL
SELECT 'new', (SELECT count(*) FROM (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier))
UNION ALL
SELECT 'lost', (SELECT count(*) FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later))
