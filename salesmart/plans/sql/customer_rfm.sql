, dim AS (SELECT ROW_NUMBER() OVER (ORDER BY customer_id)::INTEGER AS customer_key, * FROM clean_customers)
SELECT d.customer_key, d.customer_id, d.customer_name, d.segment, d.country, d.state,
    (DATE '2025-01-01' - MAX(f.order_date))::INTEGER AS recency_days,
    COUNT(DISTINCT f.order_id) AS frequency,
    SUM(f.net_sales)::DECIMAL(28,2) AS monetary_value,
    SUM(f.net_sales)::DOUBLE / COUNT(*) AS avg_order_value,
    MIN(f.order_date) AS first_order_date, MAX(f.order_date) AS last_order_date
FROM fact_lines f JOIN dim d ON f.customer_id = d.customer_id
GROUP BY d.customer_key, d.customer_id, d.customer_name, d.segment, d.country, d.state
