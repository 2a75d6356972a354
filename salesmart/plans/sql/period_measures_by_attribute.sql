, described AS (
    SELECT f.order_date, f.customer_id, f.net_sales, f.region, p.category, c.segment
    FROM fact_lines f LEFT JOIN clean_products p ON p.product_id = f.product_id
    LEFT JOIN clean_customers c ON c.customer_id = f.customer_id
),
stacked AS (
    SELECT 'region' AS attribute, COALESCE(region, '') AS value, order_date, customer_id, net_sales FROM described
    UNION ALL SELECT 'category', COALESCE(category, ''), order_date, customer_id, net_sales FROM described
    UNION ALL SELECT 'segment', COALESCE(segment, ''), order_date, customer_id, net_sales FROM described
),
daily AS (SELECT attribute, value, order_date AS d, SUM(net_sales) AS net FROM stacked GROUP BY ALL),
bounds AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM daily),
periods AS (
    SELECT 'day' AS grain, UNNEST(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS s FROM bounds
    UNION ALL SELECT 'month', UNNEST(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))::DATE FROM bounds
    UNION ALL SELECT 'quarter', UNNEST(generate_series(date_trunc('quarter', lo), date_trunc('quarter', hi), INTERVAL 3 MONTH))::DATE FROM bounds
    UNION ALL SELECT 'year', UNNEST(generate_series(date_trunc('year', lo), date_trunc('year', hi), INTERVAL 1 YEAR))::DATE FROM bounds
),
spans AS (
    SELECT *, CASE grain WHEN 'day' THEN s WHEN 'month' THEN last_day(s) WHEN 'quarter' THEN last_day((s + INTERVAL 2 MONTH)::DATE)
                         ELSE last_day((s + INTERVAL 11 MONTH)::DATE) END AS e
    FROM periods
),
ranges AS (
    SELECT grain, s, 'net' AS measure, s AS a, e AS b FROM spans
    UNION ALL SELECT grain, s, 'mtd', date_trunc('month', e)::DATE, e FROM spans
    UNION ALL SELECT grain, s, 'qtd', date_trunc('quarter', e)::DATE, e FROM spans
    UNION ALL SELECT grain, s, 'ytd', date_trunc('year', e)::DATE, e FROM spans
    UNION ALL SELECT grain, s, 'm3', CASE WHEN e = last_day(e) THEN (date_trunc('month', e) - INTERVAL 2 MONTH)::DATE
                                          ELSE ((e - INTERVAL 3 MONTH) + INTERVAL 1 DAY)::DATE END, e FROM spans
    UNION ALL SELECT grain, s, 'py', (s - INTERVAL 1 YEAR)::DATE,
        CASE grain WHEN 'day' THEN (e - INTERVAL 1 YEAR)::DATE ELSE last_day((e - INTERVAL 1 YEAR)::DATE) END FROM spans
    UNION ALL SELECT grain, s, 'pm', (s - INTERVAL 1 MONTH)::DATE,
        CASE grain WHEN 'day' THEN (e - INTERVAL 1 MONTH)::DATE ELSE last_day((e - INTERVAL 1 MONTH)::DATE) END FROM spans
),
sums AS (
    SELECT attribute, value, grain, s, measure, SUM(net)::DECIMAL(28,2) AS net
    FROM ranges JOIN daily ON d BETWEEN a AND b GROUP BY ALL
),
wide AS (
    SELECT g.attribute, g.value, p.grain, p.s, p.e,
        MAX(net) FILTER (measure = 'net') AS net_sales, MAX(net) FILTER (measure = 'mtd') AS net_sales_mtd,
        MAX(net) FILTER (measure = 'qtd') AS net_sales_qtd, MAX(net) FILTER (measure = 'ytd') AS net_sales_ytd,
        MAX(net) FILTER (measure = 'py') AS net_sales_py, MAX(net) FILTER (measure = 'pm') AS net_sales_pm,
        MAX(net) FILTER (measure = 'm3') AS net_sales_3m
    FROM (SELECT DISTINCT attribute, value FROM daily) g CROSS JOIN spans p LEFT JOIN sums USING (attribute, value, grain, s)
    GROUP BY ALL
),
buyers AS (
    SELECT attribute, value, grain, s, COUNT(DISTINCT customer_id) AS n FROM spans JOIN stacked ON order_date BETWEEN s AND e GROUP BY ALL
),
firsts AS (SELECT attribute, value, customer_id, MIN(order_date) AS d FROM stacked GROUP BY ALL),
new_buyers AS (SELECT attribute, value, grain, s, COUNT(*) AS n FROM spans JOIN firsts ON d BETWEEN s AND e GROUP BY ALL)
SELECT attribute, NULLIF(value, '') AS value, grain, s AS period_start, net_sales, net_sales_mtd, net_sales_qtd, net_sales_ytd,
    net_sales_py, net_sales_pm, net_sales_3m,
    CASE WHEN net_sales IS NULL AND net_sales_py IS NULL THEN NULL WHEN COALESCE(net_sales_py, 0) = 0 THEN 0.0
         ELSE (COALESCE(net_sales, 0) - net_sales_py)::DOUBLE / net_sales_py::DOUBLE END * 100 AS yoy_growth_pct,
    CASE WHEN net_sales IS NULL AND net_sales_pm IS NULL THEN NULL WHEN COALESCE(net_sales_pm, 0) = 0 THEN 0.0
         ELSE (COALESCE(net_sales, 0) - net_sales_pm)::DOUBLE / net_sales_pm::DOUBLE END * 100 AS mom_growth_pct,
    COALESCE(b.n, 0) AS unique_customers, COALESCE(f.n, 0) AS new_customers
FROM wide LEFT JOIN buyers b USING (attribute, value, grain, s) LEFT JOIN new_buyers f USING (attribute, value, grain, s)
