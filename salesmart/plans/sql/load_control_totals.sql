SELECT (SELECT COUNT(*) FROM clean_customers) AS customers, (SELECT COUNT(*) FROM clean_products) AS products,
    COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, SUM(quantity)::BIGINT AS units,
    SUM(gross_sales)::DECIMAL(28,2) AS gross_sales, SUM(net_sales)::DECIMAL(28,2) AS net_sales
FROM clean_sales
