, dim AS (SELECT ROW_NUMBER() OVER (ORDER BY product_id)::INTEGER AS product_key, * FROM clean_products),
grouped AS (
    SELECT d.product_key, d.product_id, d.product_name, d.category, d.sub_category, d.brand, d.list_price,
        SUM(f.quantity)::BIGINT AS units_sold, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales,
        SUM(f.profit)::DECIMAL(28,2) AS gross_profit,
        SUM(f.discount)::DOUBLE / COUNT(*) AS avg_discount_rate
    FROM fact_lines f JOIN dim d ON f.product_id = d.product_id
    GROUP BY ALL
)
SELECT product_key, product_id, product_name, category, sub_category, brand, list_price, units_sold, net_sales,
    gross_profit,
    CASE WHEN gross_profit IS NULL THEN NULL
         WHEN net_sales = 0 THEN 0.0
         ELSE sign(gross_profit) * sign(net_sales)
              * ((20000 * abs((gross_profit * 100)::HUGEINT) + abs((net_sales * 100)::HUGEINT))
                 // (2 * abs((net_sales * 100)::HUGEINT)))::DOUBLE / 100.0
    END AS profit_margin_pct,
    avg_discount_rate
FROM grouped
