-- Each payment of a registered user with its cohort and week number.
SELECT DISTINCT e.id, user_id, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week,
       CAST(date_trunc('week', enrolled_at) AS DATE) AS activity_week,
       CAST((activity_week - cohort_week) // 7 AS INTEGER) AS week_number
FROM raw_enrollments e
JOIN raw_users u ON u.id = user_id
WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL AND registered_at IS NOT NULL
