-- Profit change per sub_category from 2022 to 2023, split by what caused it. Effects are
-- added as decimals, so that the order of the products does not matter.
WITH /*cleaned_orders*/,
priced AS (
  SELECT sub_category, product_id, year(order_date) AS y, profit, discount, quantity, sale_price + discount AS list_price, sale_price - profit AS cost_price
  FROM orders WHERE year(order_date) IN (2022, 2023)
),
s AS (
  SELECT sub_category, product_id,
    coalesce(sum(profit) FILTER (WHERE y = 2022), 0)::DOUBLE AS p0, coalesce(sum(profit) FILTER (WHERE y = 2023), 0)::DOUBLE AS p1,
    coalesce(sum(list_price) FILTER (WHERE y = 2022 AND profit IS NOT NULL), 0)::DOUBLE AS l0, coalesce(sum(list_price) FILTER (WHERE y = 2023 AND profit IS NOT NULL), 0)::DOUBLE AS l1,
    coalesce(sum(discount) FILTER (WHERE y = 2022 AND profit IS NOT NULL), 0)::DOUBLE AS d0, coalesce(sum(discount) FILTER (WHERE y = 2023 AND profit IS NOT NULL), 0)::DOUBLE AS d1,
    coalesce(sum(cost_price) FILTER (WHERE y = 2022 AND profit IS NOT NULL), 0)::DOUBLE AS c0, coalesce(sum(cost_price) FILTER (WHERE y = 2023 AND profit IS NOT NULL), 0)::DOUBLE AS c1,
    coalesce(sum(quantity) FILTER (WHERE y = 2022 AND profit IS NOT NULL), 0)::DOUBLE AS u0, coalesce(sum(quantity) FILTER (WHERE y = 2023 AND profit IS NOT NULL), 0)::DOUBLE AS u1
  FROM priced GROUP BY 1, 2
),
r AS (SELECT *, CASE WHEN u0 > 0 AND u1 > 0 THEN u1 / u0 END AS r FROM s)
SELECT sub_category, sum((p1 - p0)::DECIMAL(28,10))::DOUBLE AS profit_change, coalesce(sum((p0 * r - p0)::DECIMAL(28,10)), 0)::DOUBLE AS volume_effect, coalesce(sum((l1 - l0 * r)::DECIMAL(28,10)), 0)::DOUBLE AS price_effect,
  coalesce(sum((d0 * r - d1)::DECIMAL(28,10)), 0)::DOUBLE AS discount_effect, coalesce(sum((c0 * r - c1)::DECIMAL(28,10)), 0)::DOUBLE AS cost_effect,
  coalesce(sum((p1 - p0)::DECIMAL(28,10)) FILTER (WHERE r IS NULL), 0)::DOUBLE AS assortment_effect
FROM r GROUP BY 1
