, g AS (
    SELECT year, region,
        SUM(gross_sales)::DECIMAL(28,2) AS total_gross_sales, SUM(net_sales)::DECIMAL(28,2) AS total_net_sales,
        SUM(quantity)::BIGINT AS total_units_sold, COUNT(DISTINCT order_id) AS total_orders,
        SUM(discount_amt)::DECIMAL(28,2) AS total_discounts, SUM(cogs)::DECIMAL(28,2) AS total_cogs,
        SUM(profit)::DECIMAL(28,2) AS gross_profit, COUNT(DISTINCT customer_id) AS unique_customers
    FROM fact_lines GROUP BY year, region
)
SELECT year, region, total_gross_sales, total_net_sales, total_units_sold, total_orders, total_discounts,
    total_cogs, gross_profit,
    CASE WHEN gross_profit IS NULL THEN NULL WHEN total_net_sales = 0 THEN 0.0
         ELSE gross_profit::DOUBLE / total_net_sales::DOUBLE * 100 END AS profit_margin_pct,
    CASE WHEN total_discounts IS NULL THEN NULL WHEN total_gross_sales = 0 THEN 0.0
         ELSE total_discounts::DOUBLE / total_gross_sales::DOUBLE * 100 END AS discount_rate_pct,
    CASE WHEN total_orders = 0 THEN 0.0 ELSE total_net_sales::DOUBLE / total_orders::DOUBLE END AS avg_order_value,
    CASE WHEN total_orders = 0 THEN 0.0 ELSE total_units_sold::DOUBLE / total_orders::DOUBLE END AS avg_units_per_order,
    unique_customers,
    CASE WHEN unique_customers = 0 THEN 0.0 ELSE total_net_sales::DOUBLE / unique_customers::DOUBLE END AS revenue_per_customer
FROM g
