-- Customers by the month of their first order, and how many of them order in each later month.
WITH /*cleaned_orders*/,
named AS (SELECT * FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS first_month FROM named GROUP BY 1),
sizes AS (SELECT first_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1),
g AS (
  SELECT first_month, date_diff('month', first_month, date_trunc('month', order_date)) AS months_since,
    count(DISTINCT customer_id) AS active, sum(sale_price) AS s
  FROM named JOIN cohorts USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(first_month, '%Y%m') AS cohort_month, months_since, active AS active_customers, cohort_customers,
  ((2 * active * 1000 + cohort_customers) // (2 * cohort_customers))::DOUBLE / 10 AS retention_pct, s::DOUBLE AS total_sales
FROM g JOIN sizes USING (first_month) ORDER BY 1, 2
