-- The first incoming row of each user id that is not stored.
SELECT id, registered_at, age, city_id, source_id, batch_date AS load_date
FROM batch_users
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM raw_users)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date, seq) = 1
