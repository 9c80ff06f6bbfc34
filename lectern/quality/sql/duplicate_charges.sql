-- Payments within 15 minutes of the same user's previous one for the course.
WITH paired AS (
    SELECT *, lag(id) OVER purchases AS previous_id,
           epoch_us(enrolled_at) - epoch_us(lag(enrolled_at) OVER purchases) AS gap
    FROM (SELECT DISTINCT * FROM raw_enrollments)
    WHERE payment_status = 'paid'
      AND user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL
    WINDOW purchases AS (PARTITION BY user_id, course_id ORDER BY enrolled_at, id)
)
SELECT p.id, user_id, course_id, previous_id, gap // 1000000 AS gap_seconds, price
FROM paired p
LEFT JOIN dim_courses c ON c.id = course_id
WHERE gap <= 15 * 60 * 1000000
