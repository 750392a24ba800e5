-- Per order year: customers with lines of two or more orders, and their share of sales.
WITH /*cleaned_orders*/,
c AS (
  SELECT year(order_date)::BIGINT AS order_year, customer_id, sum(sale_price) AS s, count(DISTINCT order_id) AS n
  FROM orders GROUP BY 1, 2
),
g AS (
  SELECT order_year, count(customer_id) AS customers,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1) AS repeaters,
    coalesce(sum(s) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0) AS r, sum(s) AS s
  FROM c GROUP BY 1
),
i AS (SELECT *, (r * 1000000)::HUGEINT AS r_i, (s * 1000000)::HUGEINT AS s_i FROM g)
SELECT order_year, customers, repeaters AS repeat_customers,
  CASE WHEN customers > 0 THEN ((2 * repeaters * 1000 + customers) // (2 * customers))::DOUBLE / 10 END AS repeat_pct,
  r::DOUBLE AS repeat_sales,
  CASE WHEN s_i <> 0 THEN (sign(r_i) * sign(s_i) * ((2 * abs(r_i) * 1000 + abs(s_i)) // (2 * abs(s_i))))::DOUBLE / 10 END AS repeat_sales_pct
FROM i ORDER BY order_year ASC NULLS FIRST
