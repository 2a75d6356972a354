SELECT ROW_NUMBER() OVER (ORDER BY SUM(f.net_sales) DESC, p.product_name)::INTEGER AS position, p.product_name, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales, SUM(f.quantity)::BIGINT AS units_sold
FROM fact_lines f JOIN clean_products p ON f.product_id = p.product_id
GROUP BY p.product_name ORDER BY net_sales DESC, p.product_name LIMIT 10
