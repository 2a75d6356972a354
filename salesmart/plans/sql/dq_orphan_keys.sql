SELECT 'customer' AS kind, customer_id AS id, COUNT(*) AS lines, SUM(net_sales)::DECIMAL(28,2) AS net_sales
FROM clean_sales WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers) GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, COUNT(*), SUM(net_sales)::DECIMAL(28,2)
FROM clean_sales WHERE product_id NOT IN (SELECT product_id FROM clean_products) GROUP BY product_id
