SELECT DISTINCT payment_type, payment_id FROM {{star_facts trips_raw}}
