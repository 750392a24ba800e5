-- Per category, the best year-month by sales and its share of the category's all-time sales.
WITH /*cleaned_orders*/,
m AS (
  SELECT category, strftime(order_date, '%Y%m') AS year_month,
         sum(sale_price) AS s, sum(profit) AS p, count(*) AS n
  FROM orders WHERE category IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, sum(s) OVER (PARTITION BY category) AS total,
         row_number() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST, year_month ASC NULLS FIRST) AS rn
  FROM m
),
i AS (SELECT *, (s * 1000000)::HUGEINT AS s_i, (total * 1000000)::HUGEINT AS t_i FROM r WHERE rn = 1)
SELECT category, year_month AS peak_month, s::DOUBLE AS peak_sales, p::DOUBLE AS peak_profit, n AS peak_orders,
  CASE WHEN t_i = 0 OR t_i IS NULL OR s_i IS NULL THEN NULL
       ELSE (sign(s_i) * sign(t_i) * ((2 * abs(s_i) * 1000 + abs(t_i)) // (2 * abs(t_i))))::DOUBLE / 10 END AS pct_of_category_total
FROM i ORDER BY s DESC NULLS LAST, category ASC NULLS FIRST
