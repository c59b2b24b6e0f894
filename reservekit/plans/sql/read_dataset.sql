SELECT c.ordinal, c.column_name, c.data_type, n.row_count
FROM (VALUES (1, 'transaction_id', 'bigint'), (2, 'claim_id', 'bigint'), (3, 'transaction_date', 'date'), (4, 'transaction_year', 'smallint'), (5, 'transaction_type', 'string'), (6, 'paid_amount', 'double'), (7, 'case_reserve_change', 'double'), (8, 'accident_year', 'smallint'), (9, 'line_of_business', 'string'), (10, 'created_at', 'timestamp')) AS c(ordinal, column_name, data_type)
CROSS JOIN (SELECT count(*) AS row_count FROM claim_transactions) AS n
