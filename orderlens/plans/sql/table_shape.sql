-- Rows and columns of the raw order input.
SELECT count(*) AS row_count, 19::BIGINT AS column_count FROM order_lines
