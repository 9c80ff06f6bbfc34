-- The front-page figures for every calendar day.
WITH payments AS (
    SELECT user_id, CAST(enrolled_at AS DATE) AS day, coalesce(price, 0) AS price
    FROM raw_enrollments
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
), first_days AS (
    SELECT user_id, min(day) AS day FROM payments GROUP BY user_id
)
SELECT calendar_date AS date,
       (SELECT count(*) FROM raw_users WHERE CAST(registered_at AS DATE) = calendar_date) AS registrations,
       (SELECT count(*) FROM raw_enrollments
        WHERE CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'free_trial') AS trials,
       count(day) AS payments, CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS revenue,
       count(DISTINCT user_id) AS payers,
       (SELECT count(user_id) FROM first_days WHERE day = calendar_date) AS new_payers
FROM dim_calendar
LEFT JOIN payments ON day = calendar_date
GROUP BY calendar_date
