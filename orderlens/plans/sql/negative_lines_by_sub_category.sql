-- The negative-value audit per sub-category.
WITH /*cleaned_orders*/
SELECT sub_category, count(*) AS order_count,
       count(*) FILTER (WHERE sale_price < 0) AS negative_sale_count,
       count(*) FILTER (WHERE profit < 0) AS negative_profit_count,
       ((2 * count(*) FILTER (WHERE profit < 0) * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10 AS negative_profit_pct
FROM orders GROUP BY sub_category ORDER BY sub_category ASC NULLS FIRST
