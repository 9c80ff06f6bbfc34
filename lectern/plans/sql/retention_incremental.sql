-- Retention counts, rebuilt from the rows known after each load.
WITH members AS (
    SELECT DISTINCT as_of, id, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week
    FROM raw_users, unnest([DATE '2025-05-15', DATE '2025-06-15', DATE '2025-07-15']) AS loads (as_of)
    WHERE load_date <= as_of AND registered_at >= DATE '2025-03-31'
), member_weeks AS (
    SELECT *,
           EXISTS (FROM raw_enrollments e
                   WHERE e.user_id = u.id AND payment_status = 'paid' AND load_date <= as_of
                     AND date_trunc('week', enrolled_at) = cohort_week + 7 * week_number) AS kept
    FROM members u, unnest([0, 1, 2, 3, 4, 5]) AS numbers (week_number)
)
SELECT as_of, cohort_week, week_number, count(*) AS cohort_size, count(*) FILTER (kept) AS retained_users
FROM member_weeks
GROUP BY ALL
