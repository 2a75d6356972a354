SELECT f.yyyymm, COUNT(DISTINCT f.order_id) AS order_count, SUM(f.net_sales)::DECIMAL(28,2) AS net_sales,
    SUM(f.profit)::DECIMAL(28,2) AS gross_profit
FROM fact_lines f
WHERE f.year IN (2023, 2024) AND f.region IN ('NORTHEAST', 'PACIFIC')
  AND f.product_id IN (SELECT product_id FROM clean_products WHERE category IN ('Hardware'))
GROUP BY f.yyyymm
