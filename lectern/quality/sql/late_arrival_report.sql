-- The rows of each daily load by how late they came.
WITH lags (table_name, load_date, days) AS (
    SELECT 'raw_users', load_date, load_date - CAST(registered_at AS DATE) FROM raw_users
    UNION ALL
    SELECT 'raw_enrollments', load_date, load_date - CAST(enrolled_at AS DATE) FROM raw_enrollments
)
SELECT table_name, load_date, count(*) FILTER (days = 0) AS on_time_rows,
       count(*) FILTER (days > 0) AS late_rows, count(*) FILTER (days < 0) AS early_rows,
       count(*) - count(days) AS undated_rows, CAST(max(days) AS INTEGER) AS max_lag_days
FROM lags
GROUP BY ALL
