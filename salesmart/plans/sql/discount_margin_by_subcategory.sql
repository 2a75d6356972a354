, g AS (
    SELECT p.category, p.sub_category, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales,
        SUM(f.discount_amt) AS disc, SUM(f.gross_sales) AS gross, SUM(f.profit) AS profit
    FROM fact_lines f JOIN clean_products p ON f.product_id = p.product_id GROUP BY p.category, p.sub_category
)
SELECT category, sub_category, net_sales,
    CASE WHEN disc IS NULL THEN NULL WHEN gross = 0 THEN 0.0 ELSE disc::DOUBLE / gross::DOUBLE * 100 END AS discount_rate_pct,
    CASE WHEN profit IS NULL THEN NULL WHEN net_sales = 0 THEN 0.0
         ELSE profit::DOUBLE / net_sales::DOUBLE * 100 END AS profit_margin_pct
FROM g
