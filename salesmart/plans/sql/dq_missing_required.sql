UNPIVOT (
    SELECT COUNT(*) FILTER (WHERE sales_key IS NULL) AS sales_key, COUNT(*) FILTER (WHERE date_key IS NULL) AS date_key,
        COUNT(*) FILTER (WHERE customer_key IS NULL) AS customer_key, COUNT(*) FILTER (WHERE product_key IS NULL) AS product_key,
        COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id, COUNT(*) FILTER (WHERE order_line IS NULL) AS order_line,
        COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity, COUNT(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
        COUNT(*) FILTER (WHERE discount IS NULL) AS discount, COUNT(*) FILTER (WHERE gross_sales IS NULL) AS gross_sales,
        COUNT(*) FILTER (WHERE discount_amt IS NULL) AS discount_amt, COUNT(*) FILTER (WHERE net_sales IS NULL) AS net_sales,
        COUNT(*) FILTER (WHERE cogs IS NULL) AS cogs, COUNT(*) FILTER (WHERE profit IS NULL) AS profit,
        COUNT(*) FILTER (WHERE _loaded_at IS NULL) AS _loaded_at
    FROM fact_keyed
) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
