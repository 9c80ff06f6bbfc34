-- The served payments after undisturbed runs for 2025-07-14 and 2025-07-15. The second batch counts only
-- from the first run's last day on.
WITH rows_of_day_1 AS (
    SELECT id FROM raw_users WHERE CAST(registered_at AS DATE) = DATE '2025-07-14'
    UNION ALL
    SELECT id FROM raw_enrollments WHERE CAST(enrolled_at AS DATE) = DATE '2025-07-14'
), users_1 AS (
    FROM raw_users
    UNION ALL
    SELECT id, registered_at, age, city_id, source_id, batch_date
    FROM batch_users
    WHERE batch_date = DATE '2025-07-14' AND NOT EXISTS (FROM rows_of_day_1)
      AND id IS NOT NULL AND id NOT IN (SELECT id FROM raw_users)
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
), enrollments_1 AS (
    FROM raw_enrollments
    UNION ALL
    SELECT id, user_id, course_id, enrolled_at, payment_status, batch_date
    FROM batch_enrollments
    WHERE batch_date = DATE '2025-07-14' AND NOT EXISTS (FROM rows_of_day_1)
      AND id IS NOT NULL AND id NOT IN (SELECT id FROM raw_enrollments)
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
), rows_of_day_2 AS (
    SELECT id FROM users_1 WHERE CAST(registered_at AS DATE) = DATE '2025-07-15'
    UNION ALL
    SELECT id FROM enrollments_1 WHERE CAST(enrolled_at AS DATE) = DATE '2025-07-15'
), enrollments_2 AS (
    FROM enrollments_1
    UNION ALL
    SELECT id, user_id, course_id, enrolled_at, payment_status, batch_date
    FROM batch_enrollments
    WHERE batch_date = DATE '2025-07-15' AND NOT EXISTS (FROM rows_of_day_2)
      AND id IS NOT NULL AND id NOT IN (SELECT id FROM enrollments_1)
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
), mark AS (
    SELECT coalesce(max(calendar_date), DATE '2000-01-01')
    FROM dim_calendar
    WHERE calendar_date <= DATE '2025-07-14'
), counted AS (
    FROM enrollments_1 WHERE enrolled_at < (FROM mark)
    UNION ALL
    FROM enrollments_2 WHERE enrolled_at >= (FROM mark)
)
SELECT calendar_date AS date, course_id, count(e.id) AS successful_payments,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(22, 2)) AS revenue
FROM dim_calendar
LEFT JOIN counted e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
LEFT JOIN dim_courses c ON c.id = course_id
WHERE calendar_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-15'
GROUP BY ALL
