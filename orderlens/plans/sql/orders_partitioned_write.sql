-- The cleaned order lines with their order year and month partition columns.
WITH /*cleaned_orders*/
SELECT order_id, order_date, ship_mode, segment, country, city, state, postal_code, region, category,
       sub_category, product_id, customer_id, quantity, src_file, ingested_at,
       discount::DECIMAL(21,6) AS discount, sale_price::DECIMAL(22,6) AS sale_price, profit::DECIMAL(23,6) AS profit,
       year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
FROM orders
