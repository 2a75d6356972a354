, rfm AS (
    SELECT f.customer_id, (DATE '2025-01-01' - MAX(f.order_date))::INTEGER AS recency_days,
        COUNT(DISTINCT f.order_id) AS frequency, SUM(f.net_sales)::DECIMAL(28,2) AS monetary_value
    FROM fact_lines f JOIN clean_customers c ON f.customer_id = c.customer_id
    GROUP BY f.customer_id
)
, scored AS (
    SELECT *, NTILE(5) OVER (ORDER BY recency_days DESC, customer_id)::INTEGER AS r_score,
        NTILE(5) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_score,
        NTILE(5) OVER (ORDER BY monetary_value, customer_id)::INTEGER AS m_score
    FROM rfm
)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code FROM scored
