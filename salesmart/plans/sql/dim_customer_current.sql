SELECT (ROW_NUMBER() OVER (ORDER BY customer_id))::INTEGER AS customer_key, customer_id, customer_name, segment,
    country, state, city, postal_code, email, TRUE AS is_current,
    TIMESTAMP '2025-03-31 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM clean_customers
