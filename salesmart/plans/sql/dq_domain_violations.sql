SELECT 'discount_range' AS rule, COUNT(*) FILTER (WHERE discount < 0 OR discount > 1) AS violations FROM fact_lines
UNION ALL
SELECT 'profit_arithmetic', COUNT(*) FILTER (WHERE cogs IS NOT NULL AND profit IS DISTINCT FROM net_sales - cogs) FROM fact_lines
UNION ALL
SELECT 'outside_calendar', COUNT(*) FILTER (
    WHERE order_date NOT BETWEEN DATE '2018-01-01' AND DATE '2030-12-31'
       OR ship_date NOT BETWEEN DATE '2018-01-01' AND DATE '2030-12-31') FROM fact_lines
UNION ALL
SELECT 'text_length',
    (SELECT COUNT(*) FROM clean_customers WHERE length(customer_id) > 50 OR length(customer_name) > 200
        OR length(email) > 200 OR length(segment) > 50 OR length(postal_code) > 20 OR length(country) > 100
        OR length(state) > 100 OR length(city) > 100)
  + (SELECT COUNT(*) FROM clean_products WHERE length(product_id) > 50 OR length(product_name) > 500
        OR length(category) > 100 OR length(sub_category) > 100 OR length(brand) > 100)
