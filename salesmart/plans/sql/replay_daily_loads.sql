, first_arrival AS (
    SELECT order_id, order_line, MIN(_run_date) AS first_run FROM sales_valid_priced GROUP BY order_id, order_line
),
product_snapshots AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY product_id, _run_date
            ORDER BY _ingested_at DESC, product_name ASC NULLS LAST, category ASC NULLS LAST,
                sub_category ASC NULLS LAST, brand ASC NULLS LAST, standard_cost ASC NULLS LAST,
                list_price ASC NULLS LAST) AS rn
        FROM products_parsed WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
    WHERE rn = 1
),
product_keys AS (
    SELECT product_id, first_run, (ROW_NUMBER() OVER (ORDER BY first_run, product_id))::INTEGER AS product_key
    FROM (SELECT product_id, MIN(_run_date) AS first_run FROM product_snapshots GROUP BY product_id)
),
region_keys AS (
    SELECT region, first_run, (ROW_NUMBER() OVER (ORDER BY first_run, region))::INTEGER AS region_key
    FROM (SELECT region, MIN(_run_date) AS first_run FROM sales_valid_priced WHERE region IS NOT NULL GROUP BY region)
),
versions_opened AS (
    SELECT v.customer_key, v.customer_id, v.valid_from, c._run_date AS opened_run
    FROM customer_versions v
    JOIN customer_changes c ON c.customer_id = v.customer_id AND c._ingested_at = v.valid_from
),
first_rows AS (
    SELECT * FROM (
        SELECT v.*, f.first_run, ROW_NUMBER() OVER (
            PARTITION BY v.order_id, v.order_line
            ORDER BY v._ingested_at DESC,
                raw_order_id ASC NULLS LAST, raw_order_line ASC NULLS LAST, raw_order_date ASC NULLS LAST,
                raw_ship_date ASC NULLS LAST, raw_ship_mode ASC NULLS LAST, raw_customer_id ASC NULLS LAST,
                raw_product_id ASC NULLS LAST, raw_region ASC NULLS LAST, raw_quantity ASC NULLS LAST,
                raw_unit_price ASC NULLS LAST, raw_discount ASC NULLS LAST, raw_cogs ASC NULLS LAST) AS rn1
        FROM sales_valid_priced v JOIN first_arrival f USING (order_id, order_line)
        WHERE v._run_date = f.first_run)
    WHERE rn1 = 1
),
arrived AS (
    SELECT s.*, r.first_run, r.order_date AS first_order_date, r.customer_id AS first_customer_id,
        r.product_id AS first_product_id, r.region AS first_region
    FROM clean_sales s JOIN first_rows r USING (order_id, order_line)
),
costed AS (
    SELECT a.*,
        COALESCE(a.cogs, ((SELECT p.standard_cost FROM product_snapshots p
                           WHERE p.product_id = a.product_id AND p._run_date <= a._run_date
                           ORDER BY p._run_date DESC LIMIT 1) * a.quantity)::DECIMAL(18,2)) AS filled_cogs,
        (SELECT v.customer_key FROM versions_opened v
         WHERE v.customer_id = a.first_customer_id AND v.opened_run <= a.first_run
         ORDER BY v.valid_from DESC LIMIT 1) AS customer_key
    FROM arrived a
)
SELECT (ROW_NUMBER() OVER (ORDER BY c.first_run, c.order_id, c.order_line))::BIGINT AS sales_key,
    (YEAR(c.first_order_date) * 10000 + MONTH(c.first_order_date) * 100 + DAY(c.first_order_date))::INTEGER AS date_key,
    c.customer_key,
    CASE WHEN pk.first_run <= c.first_run THEN pk.product_key END AS product_key,
    CASE WHEN rk.first_run <= c.first_run THEN rk.region_key END AS region_key,
    c.order_id, c.order_line, c.quantity, c.net_sales, c.filled_cogs AS cogs,
    (c.net_sales - c.filled_cogs)::DECIMAL(18,2) AS profit
FROM costed c
LEFT JOIN product_keys pk ON pk.product_id = c.first_product_id
LEFT JOIN region_keys rk ON rk.region = c.first_region
