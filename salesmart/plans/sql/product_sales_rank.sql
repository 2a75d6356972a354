, per AS (SELECT product_id, SUM(net_sales) AS net FROM fact_lines GROUP BY product_id),
n AS (
    SELECT p.product_name, SUM(per.net)::DECIMAL(28,2) AS net_sales
    FROM clean_products p LEFT JOIN per ON per.product_id = p.product_id GROUP BY p.product_name
),
r AS (SELECT net_sales, DENSE_RANK() OVER (ORDER BY net_sales DESC)::INTEGER AS rank
      FROM (SELECT DISTINCT net_sales FROM n WHERE net_sales IS NOT NULL))
SELECT n.product_name, n.net_sales, COALESCE(r.rank, 0) AS rank,
    CASE WHEN COALESCE(r.rank, 0) BETWEEN 1 AND 10 THEN 'Top 10' ELSE 'Others' END AS top10_flag
FROM n LEFT JOIN r ON r.net_sales = n.net_sales
