SELECT order_id, raw_order_line AS order_line, _source_path, reason
FROM sales_checked
WHERE reason IS NOT NULL
