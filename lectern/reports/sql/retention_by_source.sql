-- Retention per reporting week, channel and week number.
WITH weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', calendar_date) AS DATE) AS monday
    FROM dim_calendar
    WHERE calendar_date >= DATE '2025-03-31'
), users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), members AS (
    SELECT DISTINCT id, source, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week FROM users
), member_weeks AS (
    SELECT *,
           EXISTS (FROM raw_enrollments e
                   WHERE e.user_id = u.id AND payment_status = 'paid'
                     AND date_trunc('week', enrolled_at) = cohort_week + 7 * week_number) AS kept
    FROM members u, unnest([0, 1, 2, 3, 4, 5]) AS numbers (week_number)
)
SELECT cohort_week, source, week_number, count(*) AS cohort_size, count(*) FILTER (kept) AS retained_users,
       CAST((2000 * retained_users + cohort_size) // nullif(2 * cohort_size, 0) * 0.001 AS DECIMAL(24, 3))
           AS retention_rate
FROM member_weeks
WHERE cohort_week IN (FROM weeks) AND cohort_week + 7 * week_number IN (FROM weeks)
GROUP BY cohort_week, source, week_number
