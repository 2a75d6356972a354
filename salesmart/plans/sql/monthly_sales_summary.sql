, lines AS (
    SELECT f.*, c.segment, p.category, p.sub_category
    FROM fact_lines f
    JOIN clean_customers c ON f.customer_id = c.customer_id
    JOIN clean_products p ON f.product_id = p.product_id
    WHERE f.region IS NOT NULL AND f.order_date BETWEEN DATE '2018-01-01' AND DATE '2030-12-31'
),
grouped AS (
    SELECT YEAR(order_date)::SMALLINT AS year, QUARTER(order_date)::TINYINT AS quarter,
        'Q' || QUARTER(order_date) AS quarter_label, MONTH(order_date)::TINYINT AS month,
        strftime(order_date, '%B') AS month_name, yyyymm, region, category, sub_category, segment,
        COUNT(DISTINCT order_id) AS order_count, SUM(quantity)::BIGINT AS units_sold,
        SUM(gross_sales)::DECIMAL(28,2) AS gross_sales, SUM(discount_amt)::DECIMAL(28,2) AS total_discounts,
        SUM(net_sales)::DECIMAL(28,2) AS net_sales, SUM(cogs)::DECIMAL(28,2) AS total_cogs,
        SUM(profit)::DECIMAL(28,2) AS gross_profit
    FROM lines
    GROUP BY ALL
)
SELECT *,
    CASE WHEN gross_profit IS NULL THEN NULL
         WHEN net_sales = 0 THEN 0.0
         ELSE sign(gross_profit) * sign(net_sales)
              * ((20000 * abs((gross_profit * 100)::HUGEINT) + abs((net_sales * 100)::HUGEINT))
                 // (2 * abs((net_sales * 100)::HUGEINT)))::DOUBLE / 100.0
    END AS profit_margin_pct
FROM grouped
