, firsts AS (
    SELECT customer_id, date_trunc('month', MIN(order_date))::DATE AS cohort FROM clean_sales GROUP BY customer_id
),
cohorts AS (SELECT cohort, COUNT(*) AS cohort_customers FROM firsts GROUP BY cohort),
active AS (
    SELECT cohort, date_diff('month', cohort, order_date) AS months_since,
        COUNT(DISTINCT customer_id) AS active_customers, SUM(net_sales)::DECIMAL(28,2) AS net_sales
    FROM clean_sales JOIN firsts USING (customer_id) GROUP BY ALL
),
spine AS (
    SELECT c.*, UNNEST(range(0, date_diff('month', cohort, (SELECT MAX(order_date) FROM clean_sales)) + 1)) AS months_since
    FROM cohorts c
)
SELECT (YEAR(cohort) * 100 + MONTH(cohort))::INTEGER AS cohort_yyyymm, months_since, cohort_customers,
    COALESCE(active_customers, 0) AS active_customers, net_sales,
    COALESCE(active_customers, 0)::DOUBLE / cohort_customers * 100 AS retention_pct
FROM spine LEFT JOIN active USING (cohort, months_since)
