-- Lines, average sale and profit per weekday (Sunday = 0), labelled in Arabic.
WITH /*cleaned_orders*/,
g AS (
  SELECT dayofweek(order_date) AS dow, count(*) AS n, sum(profit) AS p,
         (sum(sale_price) * 1000000)::HUGEINT AS s_i, count(sale_price)::HUGEINT * 1000000 AS c_i
  FROM orders GROUP BY 1
)
SELECT l.label AS day_name, n AS total_orders,
  CASE WHEN c_i = 0 OR s_i IS NULL THEN NULL
       ELSE (sign(s_i) * ((2 * abs(s_i) * 100 + c_i) // (2 * c_i)))::DOUBLE / 100 END AS avg_sale,
  p::DOUBLE AS total_profit
FROM g LEFT JOIN (SELECT DISTINCT day_of_week, label FROM day_labels WHERE lang = 'ar') l ON g.dow = l.day_of_week
ORDER BY n DESC, dow ASC NULLS FIRST
