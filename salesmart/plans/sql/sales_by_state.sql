SELECT c.country, c.state, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales, COUNT(DISTINCT f.order_id) AS orders
FROM fact_lines f JOIN clean_customers c ON f.customer_id = c.customer_id
GROUP BY c.country, c.state
