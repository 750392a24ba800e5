-- Lines, sales, profit, margin and loss-line share per discount band.
WITH /*cleaned_orders*/,
b AS (
  SELECT discount_percent AS pct,
         CASE WHEN discount_percent IS NULL THEN NULL
              WHEN discount_percent <= 0 THEN '0'
              WHEN discount_percent <= 5 THEN '(0,5]'
              WHEN discount_percent <= 10 THEN '(5,10]'
              WHEN discount_percent <= 20 THEN '(10,20]'
              WHEN discount_percent <= 30 THEN '(20,30]'
              WHEN discount_percent <= 50 THEN '(30,50]'
              WHEN discount_percent <= 100 THEN '(50,100]'
              ELSE '>100' END AS discount_band,
         list_price - list_price * discount_percent * 0.01 AS sale_price,
         list_price - list_price * discount_percent * 0.01 - cost_price AS profit
  FROM marked
),
g AS (
  SELECT discount_band, min(pct) AS lo, count(*) AS n, sum(sale_price) AS s, sum(profit) AS p,
         count(*) FILTER (WHERE profit < 0) AS loss,
         (sum(sale_price) * 1000000)::HUGEINT AS s_i, (sum(profit) * 1000000)::HUGEINT AS p_i
  FROM b GROUP BY 1
)
SELECT discount_band, n AS order_count, s::DOUBLE AS total_sales, p::DOUBLE AS total_profit,
  CASE WHEN s_i = 0 OR s_i IS NULL OR p_i IS NULL THEN NULL
       ELSE (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct,
  loss AS loss_lines,
  ((2 * loss * 1000 + n) // (2 * n))::DOUBLE / 10 AS loss_line_pct
FROM g ORDER BY lo ASC NULLS FIRST
