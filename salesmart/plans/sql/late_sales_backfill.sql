, punctual AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY order_id, order_line
        ORDER BY _run_date DESC, _ingested_at DESC,
            raw_order_id ASC NULLS LAST, raw_order_line ASC NULLS LAST, raw_order_date ASC NULLS LAST,
            raw_ship_date ASC NULLS LAST, raw_ship_mode ASC NULLS LAST, raw_customer_id ASC NULLS LAST,
            raw_product_id ASC NULLS LAST, raw_region ASC NULLS LAST, raw_quantity ASC NULLS LAST,
            raw_unit_price ASC NULLS LAST, raw_discount ASC NULLS LAST, raw_cogs ASC NULLS LAST) AS version
    FROM sales_valid_priced WHERE _run_date = strftime(order_date + INTERVAL 1 DAY, '%Y%m%d')
),
before AS (
    SELECT ROW_NUMBER() OVER (ORDER BY order_id, order_line) AS old_key, s.*, s.cogs AS own_cogs
    FROM punctual s WHERE version = 1
),
newer AS (SELECT * FROM fact_lines WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
kept AS (
    SELECT old_key AS sales_key, b.order_id, b.order_line, b.order_date, b.ship_date, b.customer_id, b.product_id,
        b.region, b.ship_mode,
        CASE WHEN n.order_id IS NULL THEN b.quantity ELSE n.quantity END AS quantity,
        CASE WHEN n.order_id IS NULL THEN b.unit_price ELSE n.unit_price END AS unit_price,
        CASE WHEN n.order_id IS NULL THEN b.discount ELSE n.discount END AS discount,
        CASE WHEN n.order_id IS NULL THEN b.gross_sales ELSE n.gross_sales END AS gross_sales,
        CASE WHEN n.order_id IS NULL THEN b.discount_amt ELSE n.discount_amt END AS discount_amt,
        CASE WHEN n.order_id IS NULL THEN b.net_sales ELSE n.net_sales END AS net_sales,
        CASE WHEN n.order_id IS NULL THEN COALESCE(b.cogs, (p.standard_cost * b.quantity)::DECIMAL(18,2)) ELSE n.cogs END AS cogs
    FROM before b LEFT JOIN newer n ON n.order_id = b.order_id AND n.order_line = b.order_line
    LEFT JOIN clean_products p ON p.product_id = b.product_id
),
added AS (
    SELECT (SELECT COALESCE(MAX(old_key), 0) FROM before) + ROW_NUMBER() OVER (ORDER BY order_date, order_id, order_line) AS sales_key,
        order_id, order_line, order_date, ship_date, customer_id, product_id, region, ship_mode, quantity, unit_price,
        discount, gross_sales, discount_amt, net_sales, cogs
    FROM newer n WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.order_id = n.order_id AND b.order_line = n.order_line)
),
merged AS (SELECT * FROM kept UNION ALL SELECT * FROM added)
SELECT m.sales_key, strftime(order_date, '%Y%m%d')::INTEGER AS date_key, strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
    dc.customer_key, dp.product_key, dr.region_key, order_id, order_line, ship_mode, quantity, unit_price, discount,
    gross_sales, discount_amt, net_sales, cogs, (net_sales - cogs)::DECIMAL(18,2) AS profit,
    TIMESTAMP '2025-03-31 00:00:00' AS _loaded_at
FROM merged m
LEFT JOIN (SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_key FROM clean_customers) dc USING (customer_id)
LEFT JOIN (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) AS product_key FROM clean_products) dp USING (product_id)
LEFT JOIN (SELECT region, ROW_NUMBER() OVER (ORDER BY region) AS region_key
           FROM (SELECT DISTINCT region FROM clean_sales WHERE region IS NOT NULL)) dr USING (region)
