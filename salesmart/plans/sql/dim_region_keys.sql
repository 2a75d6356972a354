SELECT (ROW_NUMBER() OVER (ORDER BY region))::INTEGER AS region_key, region
FROM (SELECT DISTINCT region FROM clean_sales WHERE region IS NOT NULL)
