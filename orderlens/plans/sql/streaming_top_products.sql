-- The ten highest-revenue products after the whole stream has arrived.
WITH /*cleaned_orders*/,
g AS (
  SELECT product_id, sum(sale_price) AS s, sum(profit) AS p, count(*) AS n,
         (sum(sale_price) * 1000000)::HUGEINT AS s_i, (sum(profit) * 1000000)::HUGEINT AS p_i,
         count(sale_price)::HUGEINT * 1000000 AS c_i
  FROM orders GROUP BY product_id
)
SELECT product_id, s::DOUBLE AS total_revenue, n AS total_orders,
  CASE WHEN c_i = 0 OR s_i IS NULL THEN NULL
       ELSE (sign(s_i) * ((2 * abs(s_i) * 100 + c_i) // (2 * c_i)))::DOUBLE / 100 END AS avg_order_value,
  p::DOUBLE AS total_profit,
  CASE WHEN s_i = 0 OR s_i IS NULL OR p_i IS NULL THEN NULL
       ELSE (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct
FROM g ORDER BY s DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10
