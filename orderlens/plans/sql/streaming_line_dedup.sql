-- One row per set of copies, from the copy that landed first (ties: smallest file).
SELECT order_id, order_date, ship_mode, segment, country, city, state, postal_code, region, category,
       sub_category, product_id, customer_id, quantity, cost_price, list_price, discount_percent, src_file, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, order_date, ship_mode, segment, country, city, state, postal_code, region, category,
                 sub_category, product_id, customer_id, quantity, cost_price, list_price, discount_percent
    ORDER BY ingested_at, src_file) AS rn
  FROM order_lines)
WHERE rn = 1
