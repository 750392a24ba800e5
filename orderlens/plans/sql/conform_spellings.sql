-- Cleaned order lines with every value in its most frequent spelling.
WITH /*cleaned_orders*/,
ship_mode_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT ship_mode AS v, count(*) AS n FROM orders WHERE ship_mode IS NOT NULL GROUP BY 1)),
segment_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT segment AS v, count(*) AS n FROM orders WHERE segment IS NOT NULL GROUP BY 1)),
country_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT country AS v, count(*) AS n FROM orders WHERE country IS NOT NULL GROUP BY 1)),
city_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT city AS v, count(*) AS n FROM orders WHERE city IS NOT NULL GROUP BY 1)),
state_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT state AS v, count(*) AS n FROM orders WHERE state IS NOT NULL GROUP BY 1)),
region_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT region AS v, count(*) AS n FROM orders WHERE region IS NOT NULL GROUP BY 1)),
category_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT category AS v, count(*) AS n FROM orders WHERE category IS NOT NULL GROUP BY 1)),
sub_category_s AS (SELECT v, first_value(v) OVER (PARTITION BY trim(regexp_replace(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY n DESC, v) AS new FROM (SELECT sub_category AS v, count(*) AS n FROM orders WHERE sub_category IS NOT NULL GROUP BY 1))
SELECT order_id, order_date, ship_mode_s.new AS ship_mode, segment_s.new AS segment, country_s.new AS country, city_s.new AS city, state_s.new AS state, postal_code, region_s.new AS region, category_s.new AS category, sub_category_s.new AS sub_category, product_id, customer_id, quantity, src_file, ingested_at, discount, sale_price, profit
FROM orders
LEFT JOIN ship_mode_s ON ship_mode_s.v = orders.ship_mode
LEFT JOIN segment_s ON segment_s.v = orders.segment
LEFT JOIN country_s ON country_s.v = orders.country
LEFT JOIN city_s ON city_s.v = orders.city
LEFT JOIN state_s ON state_s.v = orders.state
LEFT JOIN region_s ON region_s.v = orders.region
LEFT JOIN category_s ON category_s.v = orders.category
LEFT JOIN sub_category_s ON sub_category_s.v = orders.sub_category
