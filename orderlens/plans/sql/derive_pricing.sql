-- Discount amount, sale price and profit per raw line, exact decimals.
SELECT order_id, list_price, discount_percent, cost_price,
       (list_price * discount_percent * 0.01)::DECIMAL(21,6) AS discount,
       (list_price - list_price * discount_percent * 0.01)::DECIMAL(22,6) AS sale_price,
       (list_price - list_price * discount_percent * 0.01 - cost_price)::DECIMAL(23,6) AS profit
FROM order_lines
