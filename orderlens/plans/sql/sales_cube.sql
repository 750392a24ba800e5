-- Sales for every combination of region, category, segment, shipping mode and month.
WITH /*cleaned_orders*/,
g AS (
  SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
           CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(ship_mode) = 0 THEN 'ship_mode' END,
           CASE WHEN grouping(year_month) = 0 THEN 'year_month' END) AS grouped_by,
         region, category, segment, ship_mode, year_month, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
         sum(sale_price) AS s, sum(profit) AS p
  FROM (SELECT *, strftime(order_date, '%Y%m') AS year_month FROM orders)
  GROUP BY CUBE (region, category, segment, ship_mode, year_month)
),
i AS (SELECT *, (p * 1000000)::HUGEINT AS p_i, (s * 1000000)::HUGEINT AS s_i FROM g)
SELECT grouped_by, region, category, segment, ship_mode, year_month, order_count, customers, s::DOUBLE AS total_sales, p::DOUBLE AS total_profit,
  CASE WHEN s_i <> 0 THEN (sign(p_i) * sign(s_i) * ((2 * abs(p_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS profit_margin_pct
FROM i
