-- Each region's sales per day beside those of the same weekday in the 13 weeks before.
WITH /*cleaned_orders*/,
line AS (SELECT region, order_date::DATE AS d, (sale_price * 1000000)::HUGEINT AS u FROM orders WHERE order_date IS NOT NULL),
span AS (SELECT region, min(d) AS f, (SELECT max(d) FROM line) AS l FROM line GROUP BY region),
calendar AS (SELECT region, f, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS d FROM span),
total AS (SELECT region, d, sum(u)::HUGEINT AS u FROM line GROUP BY region, d),
day AS (
  SELECT c.region, c.f, c.d, coalesce(t.u, 0) AS u
  FROM calendar c LEFT JOIN total t ON t.region IS NOT DISTINCT FROM c.region AND t.d = c.d
),
past AS (
  SELECT a.region, a.d, a.u, sum(b.u)::HUGEINT AS s, sum(b.u * b.u)::HUGEINT AS q, a.d - a.f >= 91 AS known
  FROM day a LEFT JOIN day b ON b.region IS NOT DISTINCT FROM a.region AND b.d BETWEEN a.d - 91 AND a.d - 7 AND (a.d - b.d) % 7 = 0
  GROUP BY a.region, a.d, a.u, a.f
)
SELECT region, d AS order_date, u::DOUBLE / 1000000 AS total_sales,
  CASE WHEN known THEN s::DOUBLE / 13000000 END AS expected_sales,
  CASE WHEN known THEN sqrt((13 * q - s * s)::DOUBLE) / 13000000 END AS deviation,
  CASE WHEN known THEN (13 * u - s) * (13 * u - s) > 9 * (13 * q - s * s) END AS is_unusual
FROM past
