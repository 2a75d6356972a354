, firsts AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY order_id, order_line
            ORDER BY _run_date, _ingested_at,
                raw_order_id ASC NULLS LAST, raw_order_line ASC NULLS LAST, raw_order_date ASC NULLS LAST,
                raw_ship_date ASC NULLS LAST, raw_ship_mode ASC NULLS LAST, raw_customer_id ASC NULLS LAST,
                raw_product_id ASC NULLS LAST, raw_region ASC NULLS LAST, raw_quantity ASC NULLS LAST,
                raw_unit_price ASC NULLS LAST, raw_discount ASC NULLS LAST, raw_cogs ASC NULLS LAST) AS rn1
        FROM sales_valid_priced)
    WHERE rn1 = 1
),
versions AS (
    SELECT order_id, order_line, COUNT(DISTINCT (quantity, unit_price, discount, cogs)) AS versions
    FROM sales_valid_priced GROUP BY ALL HAVING COUNT(DISTINCT (quantity, unit_price, discount, cogs)) >= 2
)
SELECT v.order_id, v.order_line, f._run_date AS first_run_date, c._run_date AS last_run_date,
    f.quantity AS first_quantity, c.quantity AS last_quantity, f.net_sales AS first_net_sales,
    c.net_sales AS last_net_sales, v.versions
FROM versions v JOIN firsts f USING (order_id, order_line) JOIN clean_sales c USING (order_id, order_line)
