-- Users per sign-up week and channel who took a trial and paid after it.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), trials AS (
    SELECT *, (SELECT min(enrolled_at) FROM raw_enrollments
               WHERE user_id = u.id AND payment_status = 'free_trial' AND enrolled_at >= registered_at)
                  AS tried_at
    FROM users u
    WHERE registered_at IS NOT NULL
), journeys AS (
    SELECT *, EXISTS (FROM raw_enrollments
                      WHERE user_id = t.id AND payment_status = 'paid' AND enrolled_at > tried_at)
                  AS converted
    FROM trials t
)
SELECT CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week, source, count(*) AS registered_users,
       count(tried_at) AS trial_users, count(*) FILTER (converted) AS converted_users,
       CAST((2000 * trial_users + registered_users) // nullif(2 * registered_users, 0) * 0.001
            AS DECIMAL(24, 3)) AS trial_rate,
       CAST((2000 * converted_users + trial_users) // nullif(2 * trial_users, 0) * 0.001 AS DECIMAL(24, 3))
           AS conversion_rate
FROM journeys
GROUP BY cohort_week, source
