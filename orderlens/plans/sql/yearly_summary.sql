-- Per order year: lines, customers, products, sales, profit and margin.
WITH /*cleaned_orders*/,
g AS (
  SELECT year(order_date)::BIGINT AS order_year, count(*) AS n, count(DISTINCT customer_id) AS c,
         count(DISTINCT product_id) AS pr, sum(sale_price) AS s, sum(profit) AS p
  FROM orders GROUP BY 1
),
i AS (SELECT *, (s * 1000000)::HUGEINT AS s_i, (p * 1000000)::HUGEINT AS p_i FROM g)
SELECT order_year, n AS order_count, c AS customers, pr AS products, s::DOUBLE AS total_sales, p::DOUBLE AS total_profit,
  CASE WHEN s_i = 0 OR s_i IS NULL OR p_i IS NULL THEN NULL
       ELSE (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct
FROM i ORDER BY order_year ASC NULLS FIRST
