, days AS (
    SELECT UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS date FROM fact_lines
),
d AS (
    SELECT days.date, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales
    FROM days LEFT JOIN fact_lines f ON f.order_date = days.date GROUP BY days.date
)
SELECT date, net_sales,
    SUM(net_sales) OVER (PARTITION BY YEAR(date), MONTH(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS net_sales_mtd,
    SUM(net_sales) OVER (PARTITION BY YEAR(date), QUARTER(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS net_sales_qtd,
    SUM(net_sales) OVER (PARTITION BY YEAR(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS net_sales_ytd
FROM d
