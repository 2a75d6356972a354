, days AS (
    SELECT UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS date FROM fact_lines
),
daily AS (SELECT order_date AS date, SUM(net_sales)::DECIMAL(28,2) AS net_sales FROM fact_lines GROUP BY order_date)
SELECT days.date, d.net_sales, p.net_sales AS net_sales_py
FROM days
LEFT JOIN daily d ON d.date = days.date
LEFT JOIN daily p ON p.date = (days.date - INTERVAL 12 MONTH)::DATE
