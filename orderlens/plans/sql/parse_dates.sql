-- Raw order-date text and the date it parses to under the column's layout.
WITH /*cleaned_orders*/
SELECT order_id, order_date_text,
       CASE layout.f WHEN 1 THEN d1 WHEN 2 THEN d2 WHEN 3 THEN d3 END AS order_date
FROM dated CROSS JOIN layout
