, landed AS (
    SELECT 'sales' AS entity, _run_date AS run_date,
        CASE WHEN reason IS NULL THEN order_id || '#' || order_line END AS k FROM sales_checked
    UNION ALL
    SELECT 'customers', _run_date, CASE WHEN customer_name IS NOT NULL THEN customer_id END FROM customers_parsed
    UNION ALL
    SELECT 'products', _run_date, CASE WHEN product_name IS NOT NULL THEN product_id END FROM products_parsed
),
numbered AS (
    SELECT *, MAX(run_date) OVER (PARTITION BY entity, k) AS latest,
        ROW_NUMBER() OVER (PARTITION BY entity, k ORDER BY run_date DESC) AS n FROM landed
)
SELECT entity, run_date, COUNT(*) AS landed_rows,
    COUNT(*) FILTER (k IS NULL) AS rejected_rows,
    COUNT(*) FILTER (k IS NOT NULL AND run_date = latest AND n > 1) AS repeated_rows,
    COUNT(*) FILTER (k IS NOT NULL AND run_date < latest) AS superseded_rows,
    COUNT(*) FILTER (k IS NOT NULL AND n = 1) AS kept_rows
FROM numbered GROUP BY entity, run_date
