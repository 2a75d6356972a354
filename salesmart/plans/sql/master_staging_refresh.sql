SELECT 'customer' AS entity, customer_id AS id, customer_name AS name,
    concat_ws('|', COALESCE(segment, ''), COALESCE(country, ''), COALESCE(state, ''), COALESCE(city, ''),
              COALESCE(postal_code, ''), COALESCE(email, '')) AS attrs
FROM clean_customers
UNION ALL
SELECT 'product', product_id, product_name,
    concat_ws('|', COALESCE(category, ''), COALESCE(sub_category, ''), COALESCE(brand, ''),
              COALESCE(CAST(standard_cost AS VARCHAR), ''), COALESCE(CAST(list_price AS VARCHAR), ''))
FROM clean_products
