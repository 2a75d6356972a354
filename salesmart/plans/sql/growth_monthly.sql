, s AS (
    SELECT yyyymm, net_sales, LAG(net_sales, 1) OVER (ORDER BY yyyymm) AS net_sales_pm,
        LAG(net_sales, 12) OVER (ORDER BY yyyymm) AS net_sales_py
    FROM monthly_net
),
g AS (
    SELECT *,
        CASE WHEN net_sales IS NULL AND net_sales_py IS NULL THEN NULL
             WHEN COALESCE(net_sales_py, 0) = 0 THEN 0.0
             ELSE (COALESCE(net_sales, 0) - COALESCE(net_sales_py, 0))::DOUBLE / net_sales_py::DOUBLE END AS yoy_growth,
        CASE WHEN net_sales IS NULL AND net_sales_pm IS NULL THEN NULL
             WHEN COALESCE(net_sales_pm, 0) = 0 THEN 0.0
             ELSE (COALESCE(net_sales, 0) - COALESCE(net_sales_pm, 0))::DOUBLE / net_sales_pm::DOUBLE END AS mom_growth
    FROM s
)
SELECT yyyymm, net_sales, net_sales_pm, net_sales_py, yoy_growth, yoy_growth * 100 AS yoy_growth_pct,
    mom_growth, mom_growth * 100 AS mom_growth_pct
FROM g
