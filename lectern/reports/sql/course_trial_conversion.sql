-- What each course's trial users went on to buy.
WITH dated AS (
    FROM raw_enrollments WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL
), trials AS (
    SELECT user_id, course_id, min(enrolled_at) AS tried_at
    FROM dated
    WHERE payment_status = 'free_trial'
    GROUP BY ALL
), outcomes AS (
    SELECT t.user_id, t.course_id, bool_or(p.course_id = t.course_id) AS bought_it
    FROM trials t
    LEFT JOIN dated p ON p.user_id = t.user_id AND p.payment_status = 'paid' AND p.enrolled_at > tried_at
    GROUP BY ALL
)
SELECT id AS course_id, count(user_id) AS trial_users, count(*) FILTER (bought_it) AS converted_users,
       count(*) FILTER (NOT bought_it) AS switched_users,
       CAST((2000 * converted_users + trial_users) // nullif(2 * trial_users, 0) * 0.001 AS DECIMAL(24, 3))
           AS conversion_rate
FROM dim_courses
LEFT JOIN outcomes ON outcomes.course_id = id
GROUP BY id
