, keys AS (
    SELECT 'sales' AS entity, NULLIF(TRIM(order_id), '') || '#' || COALESCE(TRIM(order_line), '') AS key_value, _run_date
    FROM sales_feed WHERE NULLIF(TRIM(order_id), '') IS NOT NULL
    UNION ALL
    SELECT 'customers', NULLIF(TRIM(customer_id), ''), _run_date FROM customer_feed
    UNION ALL
    SELECT 'products', NULLIF(TRIM(product_id), ''), _run_date FROM product_feed
)
SELECT entity, key_value, COUNT(*) AS rows, COUNT(DISTINCT _run_date) AS runs
FROM keys WHERE key_value IS NOT NULL GROUP BY entity, key_value HAVING COUNT(*) >= 2
