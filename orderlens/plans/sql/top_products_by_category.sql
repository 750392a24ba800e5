-- Per category, products with dense sales rank at most 5 (ties share a rank).
WITH /*cleaned_orders*/,
g AS (
  SELECT category, product_id, sum(sale_price) AS s, sum(profit) AS p, count(*) AS n
  FROM orders GROUP BY category, product_id
),
r AS (
  SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST) AS sales_rank FROM g
)
SELECT category, product_id, s::DOUBLE AS total_sales, p::DOUBLE AS total_profit, n AS order_count,
       sales_rank::BIGINT AS sales_rank
FROM r WHERE sales_rank <= 5
ORDER BY category ASC NULLS FIRST, sales_rank, product_id ASC NULLS FIRST
