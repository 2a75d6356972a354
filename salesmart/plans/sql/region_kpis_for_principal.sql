, lines AS (
    SELECT * FROM fact_lines
    WHERE region IN (SELECT region FROM region_grants WHERE principal = 'mgr.south@corp.example')
),
g AS (
    SELECT region, FALSE AS is_total, SUM(net_sales)::DECIMAL(28,2) AS net_sales, COUNT(DISTINCT order_id) AS orders,
        SUM(profit) AS profit
    FROM lines GROUP BY region
    UNION ALL
    SELECT NULL, TRUE, SUM(net_sales)::DECIMAL(28,2), COUNT(DISTINCT order_id), SUM(profit)
    FROM lines HAVING COUNT(*) > 0
)
SELECT region, is_total, net_sales, orders,
    CASE WHEN profit IS NULL THEN NULL WHEN net_sales = 0 THEN 0.0
         ELSE profit::DOUBLE / net_sales::DOUBLE * 100 END AS profit_margin_pct
FROM g
