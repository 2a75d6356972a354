SELECT yyyymm, net_sales, LAG(net_sales, 12) OVER (ORDER BY yyyymm) AS net_sales_py FROM monthly_net
