-- Pairs of products that at least 1 % of the buying customers bought both of.
WITH /*cleaned_orders*/,
b AS (SELECT DISTINCT customer_id, product_id FROM orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id, y.product_id AS also_bought, count(*) AS both_n
  FROM b AS x JOIN b AS y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2
)
SELECT pairs.product_id, also_bought, both_n AS customers_both, x.c AS customers_product,
  ((2 * both_n * 1000 + x.c) // (2 * x.c))::DOUBLE / 10 AS confidence_pct,
  (both_n * n.n)::DOUBLE / (x.c * y.c)::DOUBLE AS lift
FROM pairs CROSS JOIN n JOIN c AS x ON x.product_id = pairs.product_id JOIN c AS y ON y.product_id = also_bought
WHERE both_n * 100 >= n.n
