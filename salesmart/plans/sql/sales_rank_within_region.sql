, named AS (
    SELECT 'product' AS entity, f.year, f.region, p.product_name AS name, f.net_sales
    FROM fact_lines f JOIN clean_products p ON p.product_id = f.product_id
    UNION ALL
    SELECT 'customer', f.year, f.region, c.customer_name, f.net_sales
    FROM fact_lines f JOIN clean_customers c ON c.customer_id = f.customer_id
),
totals AS (
    SELECT entity, year, region, name, SUM(net_sales)::DECIMAL(28,2) AS net_sales FROM named GROUP BY ALL
),
ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY entity, year, region ORDER BY net_sales DESC)::INTEGER AS rank FROM totals
)
SELECT *, CASE WHEN rank <= 10 THEN 'Top 10' ELSE 'Others' END AS top10_flag FROM ranked
