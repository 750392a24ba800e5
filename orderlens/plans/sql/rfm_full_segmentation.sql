-- Recency, frequency and monetary quartiles for every customer.
WITH /*cleaned_orders*/,
c AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders,
         sum(sale_price) AS s, sum(profit) AS p
  FROM orders GROUP BY 1
)
SELECT customer_id, last_order_date, total_orders, s::DOUBLE AS total_spent, p::DOUBLE AS total_profit,
  ntile(4) OVER (ORDER BY last_order_date DESC NULLS LAST, customer_id ASC NULLS FIRST)::BIGINT AS recency_quartile,
  ntile(4) OVER (ORDER BY total_orders ASC, customer_id ASC NULLS FIRST)::BIGINT AS frequency_quartile,
  ntile(4) OVER (ORDER BY s ASC NULLS FIRST, customer_id ASC NULLS FIRST)::BIGINT AS monetary_quartile
FROM c
