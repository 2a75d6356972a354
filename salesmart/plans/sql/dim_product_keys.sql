SELECT (ROW_NUMBER() OVER (ORDER BY product_id))::INTEGER AS product_key, product_id, product_name, category,
    sub_category, brand, standard_cost, list_price
FROM clean_products
