SELECT * FROM fact_keyed
