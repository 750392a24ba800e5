-- The orders table after a replace: exactly the cleaned order lines.
WITH /*cleaned_orders*/
SELECT order_id, order_date, ship_mode, segment, country, city, state, postal_code, region, category,
       sub_category, product_id, customer_id, quantity, src_file, ingested_at,
       discount::DECIMAL(21,6) AS discount, sale_price::DECIMAL(22,6) AS sale_price, profit::DECIMAL(23,6) AS profit
FROM orders
