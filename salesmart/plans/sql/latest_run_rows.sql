SELECT order_id, order_line, order_date, customer_id, product_id, quantity, unit_price, _source_path, _run_date
FROM sales_feed
WHERE _run_date = (SELECT MAX(_run_date) FROM sales_feed)
