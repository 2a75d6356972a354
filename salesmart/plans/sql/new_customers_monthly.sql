, u AS (SELECT yyyymm, COUNT(DISTINCT customer_id) AS unique_customers FROM fact_lines GROUP BY yyyymm),
n AS (
    SELECT (YEAR(first) * 100 + MONTH(first))::INTEGER AS yyyymm, COUNT(*) AS new_customers
    FROM (SELECT customer_id, MIN(order_date) AS first FROM fact_lines GROUP BY customer_id) GROUP BY 1
)
SELECT s.yyyymm, COALESCE(u.unique_customers, 0) AS unique_customers, COALESCE(n.new_customers, 0) AS new_customers
FROM month_spine s LEFT JOIN u ON u.yyyymm = s.yyyymm LEFT JOIN n ON n.yyyymm = s.yyyymm
