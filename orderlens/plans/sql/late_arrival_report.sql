-- Per order month: lines landing more than 7 days after the order day, and the worst delay.
WITH /*cleaned_orders*/,
d AS (SELECT strftime(order_date, '%Y%m') AS year_month,
             epoch_us(ingested_at) - epoch_us(order_date::TIMESTAMP) AS delay
      FROM orders WHERE order_date IS NOT NULL)
SELECT year_month, count(*) AS order_count,
       count(*) FILTER (WHERE delay > 7 * 86400000000) AS late_count,
       ((2 * count(*) FILTER (WHERE delay > 7 * 86400000000) * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10 AS late_pct,
       floor(max(delay) / 86400000000.0)::BIGINT AS max_delay_days
FROM d GROUP BY 1 ORDER BY 1
