-- Each cohort's users, and its payers in weeks 0 to 5.
WITH members AS (
    SELECT DISTINCT id, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week FROM raw_users
), member_weeks AS (
    SELECT *,
           EXISTS (FROM raw_enrollments e
                   WHERE e.user_id = u.id AND payment_status = 'paid'
                     AND date_trunc('week', enrolled_at) = cohort_week + 7 * week_number) AS kept
    FROM members u, unnest([0, 1, 2, 3, 4, 5]) AS numbers (week_number)
)
SELECT cohort_week, week_number, count(*) AS cohort_size, count(*) FILTER (kept) AS retained_users
FROM member_weeks
WHERE cohort_week >= DATE '2025-03-31'
GROUP BY cohort_week, week_number
