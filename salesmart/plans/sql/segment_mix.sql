, s AS (
    SELECT c.segment, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales
    FROM fact_lines f JOIN clean_customers c ON f.customer_id = c.customer_id GROUP BY c.segment
)
SELECT segment, net_sales,
    CASE WHEN (SELECT SUM(net_sales) FROM s) = 0 THEN 0.0
         ELSE net_sales::DOUBLE / (SELECT SUM(net_sales) FROM s)::DOUBLE * 100 END AS share_pct
FROM s
