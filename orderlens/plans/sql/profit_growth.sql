-- Profit change per sub_category from 2022 to 2023, with both years' sales.
WITH /*cleaned_orders*/,
g AS (
  SELECT sub_category,
         coalesce(sum(profit) FILTER (WHERE year(order_date) = 2022), 0) AS pb,
         coalesce(sum(profit) FILTER (WHERE year(order_date) = 2023), 0) AS pt,
         coalesce(sum(sale_price) FILTER (WHERE year(order_date) = 2022), 0) AS sb,
         coalesce(sum(sale_price) FILTER (WHERE year(order_date) = 2023), 0) AS st
  FROM orders WHERE year(order_date) IN (2022, 2023) GROUP BY 1
),
i AS (SELECT *, ((pt - pb) * 1000000)::HUGEINT AS g_i, (abs(pb) * 1000000)::HUGEINT AS b_i FROM g)
SELECT sub_category, pb::DOUBLE AS profit_2022, pt::DOUBLE AS profit_2023, (pt - pb)::DOUBLE AS profit_growth_absolute,
  CASE WHEN b_i = 0 THEN NULL
       ELSE (sign(g_i) * ((2 * abs(g_i) * 1000 + b_i) // (2 * b_i)))::DOUBLE / 10 END AS profit_growth_pct,
  sb::DOUBLE AS sales_2022, st::DOUBLE AS sales_2023
FROM i ORDER BY pt - pb DESC NULLS LAST, sub_category ASC NULLS FIRST
