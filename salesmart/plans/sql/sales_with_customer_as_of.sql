, v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 AS is_first FROM customer_versions)
SELECT s.order_id, s.order_line, s.order_date, s.customer_id, v.customer_key, v.segment, s.net_sales
FROM clean_sales s
LEFT JOIN v ON v.customer_id = s.customer_id
    AND (v.valid_from <= timezone('UTC', s.order_date::TIMESTAMP) OR v.is_first)
    AND (v.valid_to IS NULL OR timezone('UTC', s.order_date::TIMESTAMP) < v.valid_to)
