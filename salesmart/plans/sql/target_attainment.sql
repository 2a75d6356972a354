, net AS (SELECT yyyymm, region, SUM(net_sales)::DECIMAL(28,2) AS net_sales FROM fact_lines WHERE region IS NOT NULL GROUP BY ALL),
tgt AS (SELECT yyyymm, region, SUM(target_sales)::DECIMAL(28,2) AS target_sales
        FROM (SELECT DISTINCT yyyymm, region, target_sales FROM sales_targets) GROUP BY ALL),
j AS (SELECT COALESCE(n.yyyymm, t.yyyymm) AS yyyymm, COALESCE(n.region, t.region) AS region, n.net_sales, t.target_sales
      FROM net n FULL OUTER JOIN tgt t ON n.yyyymm = t.yyyymm AND n.region = t.region)
SELECT yyyymm, region, net_sales, target_sales,
    CASE WHEN net_sales IS NULL AND target_sales IS NULL THEN NULL
         ELSE COALESCE(net_sales, 0) - COALESCE(target_sales, 0) END::DECIMAL(28,2) AS sales_vs_target,
    CASE WHEN net_sales IS NULL AND target_sales IS NULL THEN NULL WHEN COALESCE(target_sales, 0) = 0 THEN 0.0
         ELSE (COALESCE(net_sales, 0) - COALESCE(target_sales, 0))::DOUBLE / target_sales::DOUBLE * 100 END AS sales_vs_target_pct,
    CASE WHEN net_sales IS NULL THEN NULL WHEN COALESCE(target_sales, 0) = 0 THEN 0.0
         ELSE net_sales::DOUBLE / target_sales::DOUBLE * 100 END AS sales_attainment_pct
FROM j
