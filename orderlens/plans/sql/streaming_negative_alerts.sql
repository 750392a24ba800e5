-- One alert per line with a negative sale price (first) or negative profit.
WITH /*cleaned_orders*/
SELECT order_id, product_id, ingested_at, sale_price::DECIMAL(22,6) AS sale_price, profit::DECIMAL(23,6) AS profit,
       CASE WHEN sale_price < 0 THEN 'negative_sale' ELSE 'negative_profit' END AS alert
FROM orders WHERE sale_price < 0 OR profit < 0
