SELECT DISTINCT hour, day, is_weekend, time_id FROM {{star_facts trips_raw}}
