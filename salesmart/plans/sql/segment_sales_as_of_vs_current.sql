, v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 AS is_first FROM customer_versions),
a AS (
    SELECT s.net_sales, v.segment AS seg_as_of, cur.segment AS seg_current
    FROM clean_sales s
    LEFT JOIN v ON v.customer_id = s.customer_id
        AND (v.valid_from <= timezone('UTC', s.order_date::TIMESTAMP) OR v.is_first)
        AND (v.valid_to IS NULL OR timezone('UTC', s.order_date::TIMESTAMP) < v.valid_to)
    LEFT JOIN (SELECT customer_id, segment FROM customer_versions WHERE is_current) cur ON cur.customer_id = s.customer_id
),
l AS (SELECT seg_as_of AS segment, SUM(net_sales)::DECIMAL(28,2) AS net_sales_as_of FROM a GROUP BY 1),
r AS (SELECT seg_current AS segment, SUM(net_sales)::DECIMAL(28,2) AS net_sales_current FROM a GROUP BY 1)
SELECT COALESCE(l.segment, r.segment) AS segment, l.net_sales_as_of, r.net_sales_current
FROM l FULL OUTER JOIN r ON l.segment IS NOT DISTINCT FROM r.segment
