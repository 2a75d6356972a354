SELECT region, yyyymm, SUM(net_sales)::DECIMAL(28,2) AS net_sales
FROM fact_lines WHERE region IS NOT NULL GROUP BY region, yyyymm
