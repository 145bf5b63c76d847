WITH facts AS (
    SELECT *, true AS is_old FROM {{star_facts trips_raw}}
    UNION ALL
    SELECT *, false FROM {{star_facts trips_next}}
), uses AS (
    SELECT is_old, 'payment' AS dimension, coalesce(payment_type::VARCHAR, 'null') AS member, payment_id AS id
    FROM facts
    UNION ALL
    SELECT is_old, 'time', concat_ws('/', hour, day, is_weekend), time_id FROM facts
)
SELECT dimension, member, max(id) FILTER (is_old) AS old_id, max(id) FILTER (NOT is_old) AS new_id,
    count(*) FILTER (is_old) AS old_trips, count(*) FILTER (NOT is_old) AS new_trips,
    CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'dropped'
        WHEN old_id = new_id THEN 'same' ELSE 'renumbered' END AS outcome
FROM uses
GROUP BY dimension, member
