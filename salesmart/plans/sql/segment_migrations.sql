, t AS (
    SELECT customer_id, valid_from, segment AS to_segment, LAG(segment) OVER w AS from_segment, LAG(valid_from) OVER w AS pv
    FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT YEAR(timezone('UTC', valid_from))::INTEGER AS year, from_segment, to_segment, COUNT(*) AS customers
FROM t WHERE pv IS NOT NULL AND from_segment IS DISTINCT FROM to_segment
GROUP BY ALL
