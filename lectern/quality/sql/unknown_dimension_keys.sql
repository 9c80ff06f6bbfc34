-- Channel and course ids that raw rows use but the dimensions lack.
WITH unknown (column_name, id, load_date) AS (
    SELECT 'source_id', source_id, load_date FROM raw_users ANTI JOIN dim_source s ON s.id = source_id
    UNION ALL
    SELECT 'course_id', course_id, load_date FROM raw_enrollments ANTI JOIN dim_courses c ON c.id = course_id
)
SELECT column_name, id, count(*) AS row_count,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM unknown
WHERE id IS NOT NULL
GROUP BY ALL
