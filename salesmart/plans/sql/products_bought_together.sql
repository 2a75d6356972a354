, items AS (SELECT DISTINCT order_id, product_id FROM clean_sales),
single AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS pair_orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders::DOUBLE / a.orders AS confidence_ab, pair_orders::DOUBLE / b.orders AS confidence_ba,
    pair_orders::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM items) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
