-- Each user's newest record; any incoming one is newer than the stored one.
SELECT id, registered_at, age, city_id, source_id, coalesce(batch_date, load_date) AS load_date
FROM (FROM raw_users UNION ALL BY NAME FROM batch_users)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC NULLS LAST, seq DESC) = 1
