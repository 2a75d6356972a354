SELECT product_id, product_name, category, sub_category, brand, standard_cost, list_price,
    TIMESTAMP '2025-03-31 00:00:00' AS _silver_loaded_at
FROM clean_products
