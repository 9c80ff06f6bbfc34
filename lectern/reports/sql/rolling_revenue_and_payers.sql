-- Trailing revenue and distinct payers for every calendar day.
WITH payments AS (
    SELECT user_id, CAST(enrolled_at AS DATE) AS day, coalesce(price, 0) AS price
    FROM raw_enrollments
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
)
SELECT calendar_date AS date,
       CAST(coalesce(sum(price) FILTER (day > calendar_date - 7), 0) AS DECIMAL(22, 2)) AS revenue_7d,
       CAST(coalesce(sum(price) FILTER (day > calendar_date - 28), 0) AS DECIMAL(22, 2)) AS revenue_28d,
       CAST(coalesce(sum(price) FILTER (day >= date_trunc('month', calendar_date)), 0) AS DECIMAL(22, 2))
           AS revenue_mtd,
       count(DISTINCT user_id) FILTER (day > calendar_date - 7) AS payers_7d,
       count(DISTINCT user_id) FILTER (day > calendar_date - 28) AS payers_28d
FROM dim_calendar
LEFT JOIN payments ON day BETWEEN calendar_date - 31 AND calendar_date
GROUP BY calendar_date
