-- Raw order lines with whole-cell null markers nulled; text columns first.
WITH /*cleaned_orders*/
SELECT order_date, ship_mode, segment, country, city, state, postal_code, region, category, sub_category,
       product_id, customer_id, src_file, order_id, quantity, cost_price, list_price, discount_percent, ingested_at
FROM marked
