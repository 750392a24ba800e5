-- Sets of order lines equal in all 17 delivered columns that arrived more than once.
SELECT order_id, count(*) AS copies, count(DISTINCT src_file) AS files,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_lines
GROUP BY order_id, order_date, ship_mode, segment, country, city, state, postal_code, region, category,
         sub_category, product_id, customer_id, quantity, cost_price, list_price, discount_percent
HAVING count(*) > 1
