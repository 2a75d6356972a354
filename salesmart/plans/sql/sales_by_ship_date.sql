SELECT (YEAR(ship_date) * 100 + MONTH(ship_date))::INTEGER AS ship_yyyymm, COUNT(*) AS lines,
    COUNT(DISTINCT order_id) AS order_count, SUM(net_sales)::DECIMAL(28,2) AS net_sales
FROM fact_lines WHERE ship_date IS NOT NULL
GROUP BY 1
