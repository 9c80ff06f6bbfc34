-- Days before the first load's last day keep what that load saw; later days count every row.
SELECT calendar_date AS date, course_id, count(e.id) AS successful_payments,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(22, 2)) AS revenue
FROM dim_calendar
LEFT JOIN raw_enrollments e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
    AND (load_date <= DATE '2025-05-15'
         OR CAST(enrolled_at AS DATE) >= (SELECT coalesce(max(calendar_date), DATE '2000-01-01')
                                          FROM dim_calendar WHERE calendar_date <= DATE '2025-05-15'))
LEFT JOIN dim_courses c ON c.id = course_id
WHERE calendar_date BETWEEN DATE '2000-01-01' AND DATE '2025-07-15'
GROUP BY ALL
