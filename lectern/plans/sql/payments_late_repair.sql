-- The cells before the first load's last day that hold payments which that load had not seen.
SELECT calendar_date AS date, course_id,
       count(*) FILTER (load_date <= DATE '2025-05-15') AS stored_count, count(*) AS true_count
FROM raw_enrollments
JOIN dim_calendar ON calendar_date = CAST(enrolled_at AS DATE)
WHERE payment_status = 'paid'
  AND calendar_date < (SELECT max(calendar_date) FROM dim_calendar WHERE calendar_date <= DATE '2025-05-15')
GROUP BY ALL
HAVING stored_count <> true_count
