-- Every category's sales per year-month with the month's share of the category total.
WITH /*cleaned_orders*/,
m AS (
  SELECT category, strftime(order_date, '%Y%m') AS year_month,
         sum(sale_price) AS s, sum(profit) AS p, count(*) AS n
  FROM orders WHERE category IS NOT NULL GROUP BY 1, 2
),
i AS (SELECT *, (s * 1000000)::HUGEINT AS s_i, (sum(s) OVER (PARTITION BY category) * 1000000)::HUGEINT AS t_i FROM m)
SELECT category, year_month, s::DOUBLE AS monthly_sales, p::DOUBLE AS monthly_profit, n AS monthly_orders,
  CASE WHEN t_i = 0 OR t_i IS NULL OR s_i IS NULL THEN NULL
       ELSE (sign(s_i) * sign(t_i) * ((2 * abs(s_i) * 1000 + abs(t_i)) // (2 * abs(t_i))))::DOUBLE / 10 END AS pct_of_category_total
FROM i ORDER BY category ASC NULLS FIRST, year_month ASC NULLS FIRST
