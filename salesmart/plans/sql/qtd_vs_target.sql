, q AS (
    SELECT yyyymm, month_start,
        SUM(net_sales) OVER (PARTITION BY YEAR(month_start), QUARTER(month_start) ORDER BY yyyymm
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS net_sales_qtd
    FROM monthly_net
),
t AS (
    SELECT yyyymm // 100 AS y, ((yyyymm % 100) - 1) // 3 + 1 AS qtr, SUM(target_sales)::DECIMAL(28,2) AS quarter_target
    FROM (SELECT DISTINCT yyyymm, region, target_sales FROM sales_targets) GROUP BY 1, 2
)
SELECT q.yyyymm, q.net_sales_qtd, t.quarter_target,
    CASE WHEN q.net_sales_qtd IS NULL THEN NULL WHEN COALESCE(t.quarter_target, 0) = 0 THEN 0.0
         ELSE q.net_sales_qtd::DOUBLE / t.quarter_target::DOUBLE * 100 END AS attainment_pct
FROM q LEFT JOIN t ON t.y = YEAR(q.month_start) AND t.qtr = QUARTER(q.month_start)
