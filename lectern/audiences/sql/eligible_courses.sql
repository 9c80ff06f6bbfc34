-- The catalog courses that each incoming user had not taken at sign-up.
SELECT seq, b.id, list(c.id ORDER BY c.id) AS eligible, CAST(count(*) AS INTEGER) AS eligible_count
FROM batch_users b, dim_courses c
WHERE NOT EXISTS (FROM raw_enrollments
                  WHERE user_id = b.id AND course_id = c.id AND enrolled_at < registered_at)
GROUP BY ALL
