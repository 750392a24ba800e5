-- Rows, column names, date range, rounded totals and margin of the cleaned orders.
WITH /*cleaned_orders*/,
t AS (SELECT count(*) AS n, min(order_date) AS lo, max(order_date) AS hi,
             coalesce(sum(sale_price), 0) AS s, coalesce(sum(profit), 0) AS p FROM orders),
i AS (SELECT *, (s * 1000000)::HUGEINT AS s_i, (p * 1000000)::HUGEINT AS p_i FROM t)
SELECT n AS row_count,
  'order_id,order_date,ship_mode,segment,country,city,state,postal_code,region,category,sub_category,product_id,customer_id,quantity,src_file,ingested_at,discount,sale_price,profit' AS column_names,
  lo AS min_date, hi AS max_date,
  (sign(s_i) * ((abs(s_i) + 5000) // 10000))::DOUBLE / 100 AS total_sales,
  (sign(p_i) * ((abs(p_i) + 5000) // 10000))::DOUBLE / 100 AS total_profit,
  CASE WHEN s_i = 0 THEN NULL
       ELSE (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct
FROM i
