SELECT order_id, order_line, order_date, ship_date, ship_mode, customer_id, product_id, region, quantity,
    unit_price, discount, cogs, gross_sales, discount_amt, net_sales, profit,
    TIMESTAMP '2025-03-31 00:00:00' AS _silver_loaded_at
FROM clean_sales
