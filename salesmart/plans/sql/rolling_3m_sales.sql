SELECT yyyymm, net_sales,
    SUM(net_sales) OVER (ORDER BY yyyymm ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(28,2) AS net_sales_3m
FROM monthly_net
