-- Each cohort's weekly and cumulative revenue. The amount per user is worked out in whole cents.
WITH payments AS (
    SELECT user_id, CAST(enrolled_at AS DATE) AS day, coalesce(price, 0) AS price
    FROM raw_enrollments
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
), members AS (
    SELECT DISTINCT id, CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week, week_number
    FROM raw_users, unnest([0, 1, 2, 3, 4, 5]) AS numbers (week_number)
    WHERE registered_at >= DATE '2025-03-31'
), cells AS (
    SELECT cohort_week, week_number, count(DISTINCT id) AS cohort_size,
           CAST(coalesce(sum(price) FILTER (day >= cohort_week + 7 * week_number), 0) AS DECIMAL(22, 2))
               AS revenue,
           CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS cumulative_revenue
    FROM members
    LEFT JOIN payments ON user_id = id AND day BETWEEN cohort_week AND cohort_week + 7 * week_number + 6
    GROUP BY ALL
)
SELECT *,
       CAST((CAST(200 * cumulative_revenue AS HUGEINT) + sign(cumulative_revenue) * cohort_size)
            // (2 * cohort_size) * 0.01 AS DECIMAL(22, 2)) AS revenue_per_user
FROM cells
