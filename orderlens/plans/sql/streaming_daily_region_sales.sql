-- Daily lines, sales, profit and latest arrival per region, late lines included.
WITH /*cleaned_orders*/
SELECT order_date, region, count(*) AS order_count, sum(sale_price)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit, max(ingested_at) AS last_ingested_at
FROM orders GROUP BY order_date, region
