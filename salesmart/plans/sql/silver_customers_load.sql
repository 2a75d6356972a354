SELECT customer_id, customer_name, segment, country, state, city, postal_code, email,
    TIMESTAMP '2025-03-31 00:00:00' AS _silver_loaded_at
FROM clean_customers
