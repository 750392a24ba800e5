-- Lines with negative sale price and profit, and the loss-making share.
WITH /*cleaned_orders*/
SELECT count(*) FILTER (WHERE sale_price < 0) AS negative_sale_count,
       count(*) FILTER (WHERE profit < 0) AS negative_profit_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE ((2 * count(*) FILTER (WHERE profit < 0) * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10 END AS negative_profit_pct
FROM orders
