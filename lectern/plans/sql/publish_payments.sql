-- March and April as the publish of 2025-05-15 saw them, and everything from May on.
SELECT calendar_date AS date, course_id, count(e.id) AS successful_payments,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(22, 2)) AS revenue
FROM dim_calendar
LEFT JOIN raw_enrollments e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
    AND (enrolled_at >= DATE '2025-05-01' OR load_date <= DATE '2025-05-15')
LEFT JOIN dim_courses c ON c.id = course_id
WHERE calendar_date >= DATE '2025-03-01'
GROUP BY ALL
