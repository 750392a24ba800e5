-- Lines, distinct customers, average sale, profit and margin per customer segment.
WITH /*cleaned_orders*/,
g AS (
  SELECT segment, count(*) AS n, count(DISTINCT customer_id) AS c, sum(profit) AS p,
         (sum(sale_price) * 1000000)::HUGEINT AS s_i, (sum(profit) * 1000000)::HUGEINT AS p_i,
         count(sale_price)::HUGEINT * 1000000 AS c_i
  FROM orders GROUP BY 1
)
SELECT segment, n AS order_count, c AS customers,
  CASE WHEN c_i = 0 OR s_i IS NULL THEN NULL
       ELSE (sign(s_i) * ((2 * abs(s_i) * 100 + c_i) // (2 * c_i)))::DOUBLE / 100 END AS avg_sale,
  p::DOUBLE AS total_profit,
  CASE WHEN s_i = 0 OR s_i IS NULL OR p_i IS NULL THEN NULL
       ELSE (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct
FROM g ORDER BY p DESC NULLS LAST, segment ASC NULLS FIRST
