-- Size and payers of every cohort, for every week in which it has payers.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT DISTINCT id, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week FROM raw_users)
)
SELECT cohort_week, CAST((CAST(enrolled_at AS DATE) - cohort_week) // 7 AS INTEGER) AS week_number,
       cohort_size, count(DISTINCT user_id) AS retained_users
FROM members m
JOIN raw_enrollments ON user_id = m.id AND payment_status = 'paid' AND enrolled_at >= cohort_week
GROUP BY ALL
