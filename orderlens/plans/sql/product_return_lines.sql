-- Returned lines (negative quantity) per product and month, with their sale value.
WITH /*cleaned_orders*/
SELECT product_id, strftime(order_date, '%Y%m') AS year_month, count(*) AS return_lines, sum(sale_price)::DOUBLE AS return_value
FROM orders WHERE quantity < 0 GROUP BY 1, 2
