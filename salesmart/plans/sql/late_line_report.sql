, first_run AS (SELECT order_id, order_line, MIN(_run_date) AS first_run FROM sales_valid GROUP BY ALL)
SELECT c.order_id, c.order_line, c.order_date, strptime(f.first_run, '%Y%m%d')::DATE AS first_run_date,
    (strptime(f.first_run, '%Y%m%d')::DATE - c.order_date)::INTEGER AS days_late
FROM clean_sales c JOIN first_run f USING (order_id, order_line)
WHERE strptime(f.first_run, '%Y%m%d')::DATE - c.order_date > 1
