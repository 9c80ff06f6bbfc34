-- Moves from one course to the next.
WITH steps AS (
    SELECT user_id, course_id AS from_course,
           lead(course_id) OVER (PARTITION BY user_id ORDER BY enrolled_at, id) AS to_course
    FROM (SELECT DISTINCT * FROM raw_enrollments)
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL
), counts AS (
    SELECT from_course, to_course, count(*) AS moves, count(DISTINCT user_id) AS movers,
           sum(count(*)) OVER (PARTITION BY from_course) AS moves_out
    FROM steps
    WHERE from_course <> to_course
    GROUP BY from_course, to_course
)
SELECT from_course, to_course, moves, movers,
       CAST((2000 * moves + moves_out) // nullif(2 * moves_out, 0) * 0.001 AS DECIMAL(24, 3)) AS move_share
FROM counts
