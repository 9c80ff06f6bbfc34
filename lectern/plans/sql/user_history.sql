-- The records that differ from the one before, where a day's last batch row beats its stored row.
WITH records AS (
    FROM (SELECT id, registered_at, age, city_id, source_id, load_date AS day, NULL AS seq FROM raw_users
          UNION ALL
          SELECT id, registered_at, age, city_id, source_id, batch_date, seq FROM batch_users)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY seq DESC NULLS LAST) = 1
), openings AS (
    FROM records
    QUALIFY (registered_at, age, city_id, source_id)
        IS DISTINCT FROM lag((registered_at, age, city_id, source_id)) OVER (PARTITION BY id ORDER BY day)
)
SELECT id, CAST(row_number() OVER by_day AS INT) AS version, registered_at, age, city_id, source_id,
       day AS valid_from, lead(day) OVER by_day AS valid_to, lead(day) OVER by_day IS NULL AS is_current
FROM openings
WINDOW by_day AS (PARTITION BY id ORDER BY day)
