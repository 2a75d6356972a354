, t AS (SELECT yyyymm, net_sales, LAG(net_sales, 12) OVER (ORDER BY yyyymm) AS net_sales_py FROM monthly_net),
d AS (
    SELECT *, CASE WHEN net_sales IS NULL AND net_sales_py IS NULL THEN NULL
                   ELSE COALESCE(net_sales, 0) - COALESCE(net_sales_py, 0) END::DECIMAL(28,2) AS delta
    FROM t
)
SELECT yyyymm, net_sales, net_sales_py, delta,
    SUM(delta) OVER (PARTITION BY yyyymm // 100 ORDER BY yyyymm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS running_delta
FROM d
