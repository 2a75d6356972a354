SELECT region, SUM(net_sales)::DECIMAL(28,2) AS net_sales, SUM(profit)::DECIMAL(28,2) AS gross_profit
FROM fact_lines GROUP BY region
