-- Each month's sales in 2022 against 2023, with absolute and percentage growth.
WITH /*cleaned_orders*/,
g AS (
  SELECT month(order_date)::BIGINT AS order_month,
         coalesce(sum(sale_price) FILTER (WHERE year(order_date) = 2022), 0) AS b,
         coalesce(sum(sale_price) FILTER (WHERE year(order_date) = 2023), 0) AS t
  FROM orders WHERE year(order_date) IN (2022, 2023) GROUP BY 1
),
i AS (SELECT *, ((t - b) * 1000000)::HUGEINT AS g_i, (b * 1000000)::HUGEINT AS b_i FROM g)
SELECT order_month, b::DOUBLE AS sales_2022, t::DOUBLE AS sales_2023, (t - b)::DOUBLE AS growth_absolute,
  CASE WHEN b_i = 0 THEN NULL
       ELSE (sign(g_i) * sign(b_i) * ((2 * abs(g_i) * 1000 + abs(b_i)) // (2 * abs(b_i))))::DOUBLE / 10 END AS growth_pct
FROM i ORDER BY order_month
