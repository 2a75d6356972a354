, k AS (
    SELECT SUM(CASE WHEN year = 2024 THEN net_sales END)::DECIMAL(28,2) AS net_sales,
        SUM(CASE WHEN year = 2024 THEN profit END)::DECIMAL(28,2) AS gross_profit,
        SUM(CASE WHEN year = 2023 THEN net_sales END)::DECIMAL(28,2) AS net_sales_py,
        (SELECT SUM(target_sales) FROM (SELECT DISTINCT yyyymm, region, target_sales FROM sales_targets)
         WHERE yyyymm BETWEEN 202401 AND 202412)::DECIMAL(28,2) AS target_sales
    FROM fact_lines
)
SELECT 2024 AS year, net_sales, target_sales,
    CASE WHEN net_sales IS NULL AND target_sales IS NULL THEN NULL
         ELSE COALESCE(net_sales, 0) - COALESCE(target_sales, 0) END::DECIMAL(28,2) AS sales_vs_target,
    CASE WHEN net_sales IS NULL THEN NULL WHEN COALESCE(target_sales, 0) = 0 THEN 0.0
         ELSE net_sales::DOUBLE / target_sales::DOUBLE * 100 END AS attainment_pct,
    gross_profit,
    CASE WHEN gross_profit IS NULL THEN NULL WHEN COALESCE(net_sales, 0) = 0 THEN 0.0
         ELSE gross_profit::DOUBLE / net_sales::DOUBLE * 100 END AS profit_margin_pct,
    net_sales_py,
    CASE WHEN net_sales IS NULL AND net_sales_py IS NULL THEN NULL WHEN COALESCE(net_sales_py, 0) = 0 THEN 0.0
         ELSE (COALESCE(net_sales, 0) - COALESCE(net_sales_py, 0))::DOUBLE / net_sales_py::DOUBLE * 100 END AS yoy_growth_pct
FROM k
