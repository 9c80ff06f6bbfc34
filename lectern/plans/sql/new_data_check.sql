-- Each incremental mart's mark after the load of 2025-05-15, and the rows that lie beyond it.
WITH marks (mart, mark) AS (
    SELECT 'registration', greatest(max(CAST(registered_at AS DATE)), DATE '2000-01-01')
    FROM raw_users
    WHERE load_date <= DATE '2025-05-15'
    UNION ALL
    SELECT 'payments', greatest(max(calendar_date), DATE '2000-01-01')
    FROM dim_calendar
    WHERE calendar_date <= DATE '2025-05-15'
), days (mart, day) AS (
    SELECT 'registration', CAST(registered_at AS DATE) FROM raw_users
    UNION ALL
    SELECT 'payments', CAST(enrolled_at AS DATE) FROM raw_enrollments
)
SELECT marks.mart, mark, min(day) AS first_new_day, count(day) > 0 AS has_new_data, count(day) AS new_rows,
       CAST(DATE '2025-07-15' - mark AS INTEGER) AS days_behind
FROM marks
LEFT JOIN days ON days.mart = marks.mart AND day > mark
GROUP BY marks.mart, mark
