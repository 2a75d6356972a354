SELECT year,
    SUM(CASE WHEN MONTH(order_date) = 1 THEN net_sales END)::DECIMAL(28,2) AS january,
    SUM(CASE WHEN MONTH(order_date) = 2 THEN net_sales END)::DECIMAL(28,2) AS february,
    SUM(CASE WHEN MONTH(order_date) = 3 THEN net_sales END)::DECIMAL(28,2) AS march,
    SUM(CASE WHEN MONTH(order_date) = 4 THEN net_sales END)::DECIMAL(28,2) AS april,
    SUM(CASE WHEN MONTH(order_date) = 5 THEN net_sales END)::DECIMAL(28,2) AS may,
    SUM(CASE WHEN MONTH(order_date) = 6 THEN net_sales END)::DECIMAL(28,2) AS june,
    SUM(CASE WHEN MONTH(order_date) = 7 THEN net_sales END)::DECIMAL(28,2) AS july,
    SUM(CASE WHEN MONTH(order_date) = 8 THEN net_sales END)::DECIMAL(28,2) AS august,
    SUM(CASE WHEN MONTH(order_date) = 9 THEN net_sales END)::DECIMAL(28,2) AS september,
    SUM(CASE WHEN MONTH(order_date) = 10 THEN net_sales END)::DECIMAL(28,2) AS october,
    SUM(CASE WHEN MONTH(order_date) = 11 THEN net_sales END)::DECIMAL(28,2) AS november,
    SUM(CASE WHEN MONTH(order_date) = 12 THEN net_sales END)::DECIMAL(28,2) AS december
FROM fact_lines GROUP BY year
