-- Each month's payments beside those that the publishes of 2025-05-15 and 2025-07-15 leave served.
WITH payments AS (
    SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, e.id, price,
           calendar_date >= DATE '2025-05-01'
               OR (calendar_date >= DATE '2025-03-01' AND load_date <= DATE '2025-05-15') AS served
    FROM dim_calendar
    LEFT JOIN raw_enrollments e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
    LEFT JOIN dim_courses c ON c.id = course_id
)
SELECT month, count(id) AS mart_payments, CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS mart_revenue,
       count(id) FILTER (served) AS served_payments,
       CAST(coalesce(sum(price) FILTER (served), 0) AS DECIMAL(22, 2)) AS served_revenue,
       CAST(coalesce(sum(price) FILTER (NOT served), 0) AS DECIMAL(22, 2)) AS unserved_revenue
FROM payments
GROUP BY month
