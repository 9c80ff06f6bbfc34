-- Courses with common buyers, and their lift.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS buyers
    FROM (SELECT DISTINCT user_id, course_id
          FROM raw_enrollments
          WHERE payment_status = 'paid' AND user_id IS NOT NULL AND course_id IN (SELECT id FROM dim_courses))
)
SELECT a.course_id AS course_a, b.course_id AS course_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a
JOIN bought b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.buyers, b.buyers
