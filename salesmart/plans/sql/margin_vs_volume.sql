, dim AS (SELECT ROW_NUMBER() OVER (ORDER BY product_id)::INTEGER AS product_key, product_id FROM clean_products),
g AS (
    SELECT d.product_key, d.product_id, SUM(f.quantity)::BIGINT AS units_sold,
        SUM(f.net_sales)::DECIMAL(28,2) AS net_sales, SUM(f.profit) AS profit
    FROM fact_lines f JOIN dim d ON f.product_id = d.product_id GROUP BY d.product_key, d.product_id
)
SELECT product_key, product_id, units_sold, net_sales,
    CASE WHEN profit IS NULL THEN NULL WHEN net_sales = 0 THEN 0.0
         ELSE profit::DOUBLE / net_sales::DOUBLE * 100 END AS profit_margin_pct
FROM g
