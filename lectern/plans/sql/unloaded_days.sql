-- The raw rows timed on each calendar day.
WITH days AS (
    SELECT calendar_date AS date,
           (SELECT count(*) FROM raw_users WHERE CAST(registered_at AS DATE) = calendar_date) AS user_rows,
           (SELECT count(*) FROM raw_enrollments WHERE CAST(enrolled_at AS DATE) = calendar_date)
               AS enrollment_rows
    FROM dim_calendar
)
SELECT *, user_rows = 0 AND enrollment_rows = 0 AS not_loaded,
       CAST(date - DATE '2025-07-15' AS INTEGER) AS day_offset
FROM days
