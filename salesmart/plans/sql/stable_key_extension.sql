, existing AS (
    SELECT product_id, (ROW_NUMBER() OVER (ORDER BY product_id))::INTEGER AS product_key
    FROM (SELECT DISTINCT product_id FROM (
        SELECT NULLIF(TRIM(product_id), '') AS product_id, NULLIF(TRIM(product_name), '') AS product_name
        FROM product_feed WHERE _run_date <= '20240115')
        WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
)
SELECT product_id, product_key FROM existing
UNION ALL
SELECT product_id, ((SELECT COALESCE(MAX(product_key), 0) FROM existing)
                    + ROW_NUMBER() OVER (ORDER BY product_id))::INTEGER
FROM clean_products WHERE product_id NOT IN (SELECT product_id FROM existing)
