SELECT order_id, order_line, region, net_sales FROM fact_lines
WHERE region IN (SELECT region FROM region_grants WHERE principal = 'mgr.south@corp.example')
