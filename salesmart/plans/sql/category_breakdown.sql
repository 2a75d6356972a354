, lines AS (SELECT f.*, p.category, p.sub_category FROM fact_lines f JOIN clean_products p ON f.product_id = p.product_id)
SELECT 'sub_category' AS level, category, sub_category, SUM(net_sales)::DECIMAL(28,2) AS net_sales,
    COUNT(DISTINCT order_id) AS orders
FROM lines GROUP BY category, sub_category
UNION ALL
SELECT 'category', category, NULL, SUM(net_sales)::DECIMAL(28,2), COUNT(DISTINCT order_id) FROM lines GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, SUM(net_sales)::DECIMAL(28,2), COUNT(DISTINCT order_id) FROM lines HAVING COUNT(*) > 0
