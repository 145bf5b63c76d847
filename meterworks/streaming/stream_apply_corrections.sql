SELECT * EXCLUDE (origin) FROM {{corrected_records trips_raw}}
