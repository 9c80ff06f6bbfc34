-- Each payment at its course's latest price entry on or before its day, and at the list price.
WITH payments AS (
    SELECT e.id, course_id, CAST(enrolled_at AS DATE) AS day, c.price AS list_price,
           (SELECT p.price FROM dim_course_prices p
            WHERE p.course_id = e.course_id AND valid_from <= CAST(enrolled_at AS DATE)
            ORDER BY valid_from DESC, seq DESC LIMIT 1) AS price
    FROM raw_enrollments e
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid'
)
SELECT calendar_date AS date, course_id, count(id) AS successful_payments,
       count(id) - count(price) AS unpriced_payments,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(coalesce(sum(list_price), 0) AS DECIMAL(22, 2)) AS list_revenue
FROM dim_calendar
LEFT JOIN payments ON day = calendar_date
GROUP BY calendar_date, course_id
