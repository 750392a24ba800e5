-- Each customer's first order day, first arrival, lines and spend.
WITH /*cleaned_orders*/
SELECT customer_id, min(order_date) AS first_order_date, min(ingested_at) AS first_seen_at,
       count(*) AS order_count, sum(sale_price)::DOUBLE AS total_spent
FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
