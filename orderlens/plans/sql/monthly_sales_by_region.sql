-- Lines, customers, sales, profit and margin per region and year-month.
WITH /*cleaned_orders*/,
g AS (
  SELECT region, strftime(order_date, '%Y%m') AS year_month, count(*) AS n, count(DISTINCT customer_id) AS c,
         sum(sale_price) AS s, sum(profit) AS p
  FROM orders GROUP BY 1, 2
),
i AS (SELECT *, (s * 1000000)::HUGEINT AS s_i, (p * 1000000)::HUGEINT AS p_i FROM g)
SELECT region, year_month, n AS order_count, c AS customers, s::DOUBLE AS total_sales, p::DOUBLE AS total_profit,
  CASE WHEN s_i = 0 OR s_i IS NULL OR p_i IS NULL THEN NULL
       ELSE (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct
FROM i ORDER BY region ASC NULLS FIRST, year_month ASC NULLS FIRST
