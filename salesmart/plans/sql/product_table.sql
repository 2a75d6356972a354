, g AS (
    SELECT p.product_name, p.category, SUM(f.quantity)::BIGINT AS units_sold,
        SUM(f.net_sales)::DECIMAL(28,2) AS net_sales, SUM(f.profit) AS profit
    FROM fact_lines f JOIN clean_products p ON f.product_id = p.product_id GROUP BY p.product_name, p.category
)
SELECT product_name, category, units_sold, net_sales,
    CASE WHEN profit IS NULL THEN NULL WHEN net_sales = 0 THEN 0.0
         ELSE profit::DOUBLE / net_sales::DOUBLE * 100 END AS profit_margin_pct
FROM g
