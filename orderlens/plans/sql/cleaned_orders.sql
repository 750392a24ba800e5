-- Order lines cleaned: the 22 null markers nulled in every text column, the order
-- date read with the first layout that reads every value, pricing derived.
-- Included at the head of the other statements' WITH clause.
marked AS (
  SELECT order_id, order_date AS order_date_text,
    CASE WHEN order_date IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE order_date END AS order_date,
    CASE WHEN ship_mode IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE ship_mode END AS ship_mode,
    CASE WHEN segment IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE segment END AS segment,
    CASE WHEN country IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE country END AS country,
    CASE WHEN city IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE city END AS city,
    CASE WHEN state IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE state END AS state,
    CASE WHEN postal_code IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE postal_code END AS postal_code,
    CASE WHEN region IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE region END AS region,
    CASE WHEN category IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE category END AS category,
    CASE WHEN sub_category IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE sub_category END AS sub_category,
    CASE WHEN product_id IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE product_id END AS product_id,
    CASE WHEN customer_id IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE customer_id END AS customer_id,
    quantity, cost_price, list_price, discount_percent,
    CASE WHEN src_file IN ('', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan') THEN NULL ELSE src_file END AS src_file,
    ingested_at
  FROM order_lines
),
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d1,
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS d2,
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS d3
  FROM marked
),
layout AS (
  SELECT CASE
    WHEN count(*) FILTER (WHERE order_date IS NOT NULL AND d1 IS NULL) = 0 THEN 1
    WHEN count(*) FILTER (WHERE order_date IS NOT NULL AND d2 IS NULL) = 0 THEN 2
    WHEN count(*) FILTER (WHERE order_date IS NOT NULL AND d3 IS NULL) = 0 THEN 3
  END AS f
  FROM dated
),
orders AS (
  SELECT order_id,
    CASE layout.f WHEN 1 THEN d1 WHEN 2 THEN d2 WHEN 3 THEN d3 END AS order_date,
    ship_mode, segment, country, city, state, postal_code, region, category,
    sub_category, product_id, customer_id, quantity, src_file, ingested_at,
    list_price * discount_percent * 0.01 AS discount,
    list_price - list_price * discount_percent * 0.01 AS sale_price,
    list_price - list_price * discount_percent * 0.01 - cost_price AS profit
  FROM dated CROSS JOIN layout
)
