-- Products by revenue, classed by the revenue of the products ranked before them.
WITH /*cleaned_orders*/,
p AS (
  SELECT product_id, (coalesce(sum(sale_price), 0) * 1000000)::HUGEINT AS r
  FROM orders WHERE product_id IS NOT NULL GROUP BY 1
),
w AS (
  SELECT *, row_number() OVER o AS k, (sum(r) OVER o)::HUGEINT AS upto, (sum(r) OVER ())::HUGEINT AS t
  FROM p WINDOW o AS (ORDER BY r DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, r::DOUBLE / 1000000 AS total_revenue, k AS revenue_rank,
  CASE WHEN t <> 0 THEN (sign(upto) * sign(t) * ((2 * abs(upto) * 1000 + abs(t)) // (2 * abs(t))))::DOUBLE / 10 END AS cumulative_pct,
  CASE WHEN (upto - r) * 100 < t * 80 THEN 'A' WHEN (upto - r) * 100 < t * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM w
