-- Two append-only loads; the second repeats the first one's last day.
WITH first_run AS (
    SELECT calendar_date AS date, course_id, count(e.id) AS successful_payments,
           CAST(sum(coalesce(price, 0)) AS DECIMAL(22, 2)) AS revenue
    FROM dim_calendar
    LEFT JOIN raw_enrollments e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
        AND load_date <= DATE '2025-05-15'
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE calendar_date >= DATE '2000-01-01'
      AND EXISTS (FROM raw_enrollments
                  WHERE load_date <= DATE '2025-05-15' AND CAST(enrolled_at AS DATE) > DATE '2000-01-01')
    GROUP BY ALL
), mark AS (
    SELECT coalesce(max(date), DATE '2000-01-01') FROM first_run
)
FROM first_run
UNION ALL
SELECT calendar_date AS date, course_id, count(e.id) AS successful_payments,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(22, 2)) AS revenue
FROM dim_calendar
LEFT JOIN raw_enrollments e ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid'
LEFT JOIN dim_courses c ON c.id = course_id
WHERE calendar_date >= (FROM mark)
  AND EXISTS (FROM raw_enrollments WHERE CAST(enrolled_at AS DATE) > (FROM mark))
GROUP BY ALL
