, groups AS (
    SELECT region, FALSE AS is_total, order_date, customer_id, order_id FROM clean_sales
    UNION ALL SELECT NULL, TRUE, order_date, customer_id, order_id FROM clean_sales
),
per_day AS (SELECT DISTINCT * FROM groups),
days AS (
    SELECT UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS date FROM clean_sales
),
spine AS (
    SELECT region, is_total, date, UNNEST([7, 30, 90, 365]) AS window_days
    FROM (SELECT DISTINCT region, is_total FROM groups), days
)
SELECT s.region, s.is_total, s.date, s.window_days,
    COUNT(DISTINCT p.customer_id) AS active_customers, COUNT(DISTINCT p.order_id) AS orders
FROM spine s LEFT JOIN per_day p
    ON p.is_total = s.is_total AND p.region IS NOT DISTINCT FROM s.region
    AND p.order_date <= s.date AND p.order_date > s.date - s.window_days::INTEGER
GROUP BY s.region, s.is_total, s.date, s.window_days
