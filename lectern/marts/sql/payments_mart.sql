-- Payments and revenue per calendar day and course; a day without any has one zero row.
SELECT calendar_date AS date, course_id, count(e.id) AS successful_payments,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(22, 2)) AS revenue
FROM dim_calendar
LEFT JOIN raw_enrollments e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
LEFT JOIN dim_courses c ON c.id = course_id
GROUP BY ALL
