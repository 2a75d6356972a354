sales_parsed AS (
    SELECT
        NULLIF(TRIM(order_id), '') AS order_id,
        CASE WHEN regexp_full_match(TRIM(order_line), '[+-]?[0-9]+(\.0*)?')
             THEN TRY_CAST(regexp_extract(TRIM(order_line), '^([+-]?[0-9]+)', 1) AS SMALLINT) END AS order_line,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
        NULLIF(TRIM(order_date), '') AS order_date_text,
        CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ship_date AS DATE) END AS ship_date,
        NULLIF(TRIM(ship_mode), '') AS ship_mode,
        NULLIF(TRIM(customer_id), '') AS customer_id,
        NULLIF(TRIM(product_id), '') AS product_id,
        UPPER(NULLIF(TRIM(region), '')) AS region,
        COALESCE(regexp_full_match(TRIM(quantity), '[+-]?[0-9]+(\.0*)?'), FALSE) AS quantity_whole,
        CASE WHEN regexp_full_match(TRIM(quantity), '[+-]?[0-9]+(\.0*)?')
             THEN TRY_CAST(regexp_extract(TRIM(quantity), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
        TRY_CAST(TRIM(unit_price) AS DECIMAL(18,4)) AS unit_price,
        COALESCE(TRY_CAST(TRIM(discount) AS DECIMAL(8,4)), 0)::DECIMAL(8,4) AS discount,
        TRY_CAST(TRIM(cogs) AS DECIMAL(18,2)) AS cogs,
        order_id AS raw_order_id, order_line AS raw_order_line, order_date AS raw_order_date,
        ship_date AS raw_ship_date, ship_mode AS raw_ship_mode, customer_id AS raw_customer_id,
        product_id AS raw_product_id, region AS raw_region, quantity AS raw_quantity,
        unit_price AS raw_unit_price, discount AS raw_discount, cogs AS raw_cogs,
        _source_path, _run_date, _ingested_at
    FROM sales_feed
),
sales_checked AS (
    SELECT *,
        CASE
            WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date_text IS NULL THEN 'missing_required'
            WHEN order_date IS NULL THEN 'bad_order_date'
            WHEN order_line IS NULL THEN 'bad_order_line'
            WHEN NOT quantity_whole OR NOT COALESCE(quantity > 0, FALSE) THEN 'bad_quantity'
            WHEN NOT COALESCE(unit_price > 0, FALSE) THEN 'bad_unit_price'
        END AS reason
    FROM sales_parsed
),
sales_gross AS (
    SELECT *, ROUND(quantity * unit_price, 2)::DECIMAL(18,2) AS gross_sales
    FROM sales_checked WHERE reason IS NULL
),
sales_valid AS (
    SELECT *, ROUND(gross_sales * discount, 2)::DECIMAL(18,2) AS discount_amt FROM sales_gross
),
sales_valid_priced AS (
    SELECT *, (gross_sales - discount_amt)::DECIMAL(18,2) AS net_sales FROM sales_valid
),
sales_ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY order_id, order_line
        ORDER BY _run_date DESC, _ingested_at DESC,
            raw_order_id ASC NULLS LAST, raw_order_line ASC NULLS LAST, raw_order_date ASC NULLS LAST,
            raw_ship_date ASC NULLS LAST, raw_ship_mode ASC NULLS LAST, raw_customer_id ASC NULLS LAST,
            raw_product_id ASC NULLS LAST, raw_region ASC NULLS LAST, raw_quantity ASC NULLS LAST,
            raw_unit_price ASC NULLS LAST, raw_discount ASC NULLS LAST, raw_cogs ASC NULLS LAST) AS rn
    FROM sales_valid_priced
),
clean_sales AS (
    SELECT order_id, order_line, order_date, ship_date, ship_mode, customer_id, product_id, region, quantity,
        unit_price, discount, cogs, gross_sales, discount_amt, net_sales,
        (net_sales - cogs)::DECIMAL(18,2) AS profit, _run_date, _ingested_at
    FROM sales_ranked WHERE rn = 1
),
customers_parsed AS (
    SELECT
        NULLIF(TRIM(customer_id), '') AS customer_id,
        NULLIF(TRIM(customer_name), '') AS customer_name,
        UPPER(NULLIF(TRIM(segment), '')) AS segment,
        NULLIF(TRIM(country), '') AS country,
        NULLIF(TRIM(state), '') AS state,
        NULLIF(TRIM(city), '') AS city,
        NULLIF(regexp_replace(COALESCE(TRIM(postal_code), ''), '[^0-9]', '', 'g'), '') AS postal_code,
        LOWER(NULLIF(TRIM(email), '')) AS email,
        _run_date, _ingested_at
    FROM customer_feed
),
customers_valid AS (
    SELECT * FROM customers_parsed WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
),
clean_customers AS (
    SELECT customer_id, customer_name, segment, country, state, city, postal_code, email, _run_date, _ingested_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY customer_id
            ORDER BY _run_date DESC, _ingested_at DESC, customer_name ASC NULLS LAST, segment ASC NULLS LAST,
                country ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, postal_code ASC NULLS LAST,
                email ASC NULLS LAST) AS rn
        FROM customers_valid)
    WHERE rn = 1
),
products_parsed AS (
    SELECT
        NULLIF(TRIM(product_id), '') AS product_id,
        NULLIF(TRIM(product_name), '') AS product_name,
        NULLIF(TRIM(category), '') AS category,
        NULLIF(TRIM(sub_category), '') AS sub_category,
        NULLIF(TRIM(brand), '') AS brand,
        TRY_CAST(TRIM(standard_cost) AS DECIMAL(18,2)) AS standard_cost,
        TRY_CAST(TRIM(list_price) AS DECIMAL(18,2)) AS list_price,
        _run_date, _ingested_at
    FROM product_feed
),
clean_products AS (
    SELECT product_id, product_name, category, sub_category, brand, standard_cost, list_price, _run_date, _ingested_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY product_id
            ORDER BY _run_date DESC, _ingested_at DESC, product_name ASC NULLS LAST, category ASC NULLS LAST,
                sub_category ASC NULLS LAST, brand ASC NULLS LAST, standard_cost ASC NULLS LAST,
                list_price ASC NULLS LAST) AS rn
        FROM products_parsed WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
    WHERE rn = 1
),
fact_lines AS (
    SELECT s.* REPLACE (
            COALESCE(s.cogs, (p.standard_cost * s.quantity)::DECIMAL(18,2)) AS cogs,
            (s.net_sales - COALESCE(s.cogs, (p.standard_cost * s.quantity)::DECIMAL(18,2)))::DECIMAL(18,2) AS profit),
        (YEAR(s.order_date) * 100 + MONTH(s.order_date))::INTEGER AS yyyymm,
        YEAR(s.order_date)::INTEGER AS year
    FROM clean_sales s LEFT JOIN clean_products p ON s.product_id = p.product_id
),
month_spine AS (
    SELECT (YEAR(m) * 100 + MONTH(m))::INTEGER AS yyyymm, m::DATE AS month_start
    FROM (SELECT UNNEST(generate_series(date_trunc('month', MIN(order_date)), date_trunc('month', MAX(order_date)),
                                        INTERVAL 1 MONTH)) AS m FROM fact_lines)
),
monthly_net AS (
    SELECT s.yyyymm, s.month_start, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales
    FROM month_spine s LEFT JOIN fact_lines f ON f.yyyymm = s.yyyymm
    GROUP BY s.yyyymm, s.month_start
),
customer_snapshots AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY customer_id, _run_date
            ORDER BY _ingested_at DESC, customer_name ASC NULLS LAST, segment ASC NULLS LAST, country ASC NULLS LAST,
                state ASC NULLS LAST, city ASC NULLS LAST, postal_code ASC NULLS LAST, email ASC NULLS LAST) AS rn
        FROM customers_valid)
    WHERE rn = 1
),
customer_changes AS (
    SELECT *,
        LAG(customer_id) OVER w AS p_id, LAG(customer_name) OVER w AS p_name, LAG(segment) OVER w AS p_segment,
        LAG(country) OVER w AS p_country, LAG(state) OVER w AS p_state, LAG(city) OVER w AS p_city,
        LAG(postal_code) OVER w AS p_postal, LAG(email) OVER w AS p_email
    FROM customer_snapshots
    WINDOW w AS (PARTITION BY customer_id ORDER BY _run_date)
),
customer_opens AS (
    SELECT customer_id, customer_name, segment, country, state, city, postal_code, email, _ingested_at AS valid_from
    FROM customer_changes
    WHERE p_id IS NULL OR customer_name IS DISTINCT FROM p_name OR segment IS DISTINCT FROM p_segment
       OR country IS DISTINCT FROM p_country OR state IS DISTINCT FROM p_state OR city IS DISTINCT FROM p_city
       OR postal_code IS DISTINCT FROM p_postal OR email IS DISTINCT FROM p_email
),
customer_versions AS (
    SELECT (ROW_NUMBER() OVER (ORDER BY valid_from, customer_id))::INTEGER AS customer_key, customer_id, customer_name,
        segment, country, state, city, postal_code, email,
        LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current,
        valid_from, LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM customer_opens
),
fact_keyed AS (
    SELECT (ROW_NUMBER() OVER (ORDER BY f.order_id, f.order_line))::BIGINT AS sales_key,
        (YEAR(f.order_date) * 10000 + MONTH(f.order_date) * 100 + DAY(f.order_date))::INTEGER AS date_key,
        (YEAR(f.ship_date) * 10000 + MONTH(f.ship_date) * 100 + DAY(f.ship_date))::INTEGER AS ship_date_key,
        dc.customer_key, dp.product_key, dr.region_key, f.order_id, f.order_line, f.ship_mode, f.quantity,
        f.unit_price, f.discount, f.gross_sales, f.discount_amt, f.net_sales, f.cogs, f.profit,
        TIMESTAMP '2025-03-31 00:00:00' AS _loaded_at
    FROM fact_lines f
    LEFT JOIN (SELECT customer_id, (ROW_NUMBER() OVER (ORDER BY customer_id))::INTEGER AS customer_key
               FROM clean_customers) dc ON dc.customer_id = f.customer_id
    LEFT JOIN (SELECT product_id, (ROW_NUMBER() OVER (ORDER BY product_id))::INTEGER AS product_key
               FROM clean_products) dp ON dp.product_id = f.product_id
    LEFT JOIN (SELECT region, (ROW_NUMBER() OVER (ORDER BY region))::INTEGER AS region_key
               FROM (SELECT DISTINCT region FROM clean_sales WHERE region IS NOT NULL)) dr ON dr.region = f.region
),
