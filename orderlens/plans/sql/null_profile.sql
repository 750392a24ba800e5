-- Missing cells per raw column (null or a null marker); columns with at least one.
WITH /*cleaned_orders*/,
w AS (SELECT
  count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS order_id,
  count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS order_date,
  count(*) FILTER (WHERE ship_mode IS NULL)::BIGINT AS ship_mode,
  count(*) FILTER (WHERE segment IS NULL)::BIGINT AS segment,
  count(*) FILTER (WHERE country IS NULL)::BIGINT AS country,
  count(*) FILTER (WHERE city IS NULL)::BIGINT AS city,
  count(*) FILTER (WHERE state IS NULL)::BIGINT AS state,
  count(*) FILTER (WHERE postal_code IS NULL)::BIGINT AS postal_code,
  count(*) FILTER (WHERE region IS NULL)::BIGINT AS region,
  count(*) FILTER (WHERE category IS NULL)::BIGINT AS category,
  count(*) FILTER (WHERE sub_category IS NULL)::BIGINT AS sub_category,
  count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS product_id,
  count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS customer_id,
  count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS quantity,
  count(*) FILTER (WHERE cost_price IS NULL)::BIGINT AS cost_price,
  count(*) FILTER (WHERE list_price IS NULL)::BIGINT AS list_price,
  count(*) FILTER (WHERE discount_percent IS NULL)::BIGINT AS discount_percent,
  count(*) FILTER (WHERE src_file IS NULL)::BIGINT AS src_file,
  count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS ingested_at
  FROM marked)
SELECT column_name, null_count FROM (UNPIVOT w ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0
