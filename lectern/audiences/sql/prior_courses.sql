-- The courses that each incoming enrollment's user had taken before it.
SELECT seq, prior_courses, coalesce(list_contains(prior_courses, course_id), false) AS taken_before
FROM (SELECT seq, b.course_id,
             coalesce(list_sort(list(DISTINCT e.course_id) FILTER (e.course_id IS NOT NULL)), [])
                 AS prior_courses
      FROM batch_enrollments b
      LEFT JOIN raw_enrollments e ON e.user_id = b.user_id AND e.enrolled_at < b.enrolled_at
      GROUP BY ALL)
