-- Each enrollment with its price, its user's segments and its weeks.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
)
SELECT DISTINCT e.id, user_id, course_id, payment_status, CAST(enrolled_at AS DATE) AS date, price, city_id,
       source,
       CASE WHEN u.id IS NOT NULL THEN
           CASE WHEN age >= 45 THEN '45+' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
                WHEN age >= 18 THEN '18-24' WHEN age IS NOT NULL THEN '<18' ELSE 'Unknown' END
       END AS age_group,
       CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week,
       CAST(date_trunc('week', enrolled_at) AS DATE) AS activity_week,
       CAST((activity_week - cohort_week) // 7 AS INTEGER) AS week_number
FROM raw_enrollments e
LEFT JOIN users u ON u.id = user_id
LEFT JOIN dim_courses c ON c.id = course_id
