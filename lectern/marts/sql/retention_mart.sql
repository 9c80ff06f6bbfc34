-- The share of each weekly cohort that pays in weeks 0 to 5.
WITH weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', calendar_date) AS DATE) AS monday
    FROM dim_calendar
    WHERE calendar_date >= DATE '2025-03-31'
), members AS (
    SELECT DISTINCT id, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week FROM raw_users
), member_weeks AS (
    SELECT *,
           EXISTS (FROM raw_enrollments e
                   WHERE e.user_id = u.id AND payment_status = 'paid'
                     AND date_trunc('week', enrolled_at) = cohort_week + 7 * week_number) AS kept
    FROM members u, unnest([0, 1, 2, 3, 4, 5]) AS numbers (week_number)
), cells AS (
    SELECT monday AS cohort_week, k AS week_number, count(id) AS size, count(*) FILTER (kept) AS retained
    FROM (FROM weeks, unnest([0, 1, 2, 3, 4, 5]) AS numbers (k))
    LEFT JOIN member_weeks m ON m.cohort_week = monday AND m.week_number = k
    WHERE monday + 7 * k IN (FROM weeks)
    GROUP BY monday, k
), rates AS (
    SELECT *, coalesce(CAST((2000 * retained + size) // nullif(2 * size, 0) * 0.001 AS DECIMAL(24, 3)), 0)
                  AS rate
    FROM cells
)
SELECT cohort_week,
       any_value(rate) FILTER (week_number = 0) AS week_0,
       any_value(rate) FILTER (week_number = 1) AS week_1,
       any_value(rate) FILTER (week_number = 2) AS week_2,
       any_value(rate) FILTER (week_number = 3) AS week_3,
       any_value(rate) FILTER (week_number = 4) AS week_4,
       any_value(rate) FILTER (week_number = 5) AS week_5
FROM rates
GROUP BY cohort_week
