-- Cleaned order lines with the attribute values their product, state and customer mostly have.
WITH /*cleaned_orders*/,
category_s AS (SELECT k, v FROM (SELECT product_id AS k, category AS v, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) AS place FROM orders WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY product_id, category) WHERE place = 1),
sub_category_s AS (SELECT k, v FROM (SELECT product_id AS k, sub_category AS v, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, sub_category) AS place FROM orders WHERE product_id IS NOT NULL AND sub_category IS NOT NULL GROUP BY product_id, sub_category) WHERE place = 1),
region_s AS (SELECT k, v FROM (SELECT state AS k, region AS v, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, region) AS place FROM orders WHERE state IS NOT NULL AND region IS NOT NULL GROUP BY state, region) WHERE place = 1),
segment_s AS (SELECT k, v FROM (SELECT customer_id AS k, segment AS v, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, segment) AS place FROM orders WHERE customer_id IS NOT NULL AND segment IS NOT NULL GROUP BY customer_id, segment) WHERE place = 1)
SELECT order_id, order_date, ship_mode, coalesce(segment_s.v, segment) AS segment, country, city, state, postal_code, coalesce(region_s.v, region) AS region,
  coalesce(category_s.v, category) AS category, coalesce(sub_category_s.v, sub_category) AS sub_category, product_id, customer_id, quantity, src_file, ingested_at,
  discount, sale_price, profit
FROM orders
LEFT JOIN category_s ON category_s.k = orders.product_id
LEFT JOIN sub_category_s ON sub_category_s.k = orders.product_id
LEFT JOIN region_s ON region_s.k = orders.state
LEFT JOIN segment_s ON segment_s.k = orders.customer_id
