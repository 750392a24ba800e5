-- Products with negative total profit, their revenue, loss and loss-making lines.
WITH /*cleaned_orders*/
SELECT product_id, sum(sale_price)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
       count(*) AS order_count, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       count(*) FILTER (WHERE sale_price < 0) AS negative_sale_lines
FROM orders GROUP BY product_id HAVING sum(profit) < 0
ORDER BY sum(profit), product_id ASC NULLS FIRST
