-- Consecutive unused ids for incoming enrollments without one.
SELECT seq,
       coalesce(id, (SELECT coalesce(max(id), 0)
                     FROM (SELECT id FROM raw_enrollments UNION ALL SELECT id FROM batch_enrollments))
                    + row_number() OVER (PARTITION BY id ORDER BY batch_date, seq)) AS id,
       b.id IS NULL AS assigned
FROM batch_enrollments b
