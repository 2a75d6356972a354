, m AS (SELECT yyyymm, yyyymm % 100 AS month, SUM(net_sales) AS net FROM fact_lines GROUP BY yyyymm)
SELECT month::INTEGER AS month, SUM(net)::DOUBLE / COUNT(*) AS avg_monthly_net,
    (SUM(net)::DOUBLE / COUNT(*)) / ((SELECT SUM(net) FROM m)::DOUBLE / (SELECT COUNT(*) FROM m)) AS seasonality_index
FROM m GROUP BY month
