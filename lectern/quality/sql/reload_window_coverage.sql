-- The rows timed before the start of the rolling window of the day on which they were stored.
WITH timed (table_name, load_date, moment) AS (
    SELECT 'raw_users', load_date, registered_at FROM raw_users
    UNION ALL
    SELECT 'raw_enrollments', load_date, enrolled_at FROM raw_enrollments
), windows AS (
    FROM unnest(['raw_users', 'raw_enrollments']) AS names (table_name),
         unnest([0, 1, 2, 3, 4, 5, 6]) AS lengths (window_months)
)
SELECT table_name, window_months,
       count(*) FILTER (moment < date_trunc('month', load_date) - to_months(window_months)) AS missed_rows,
       count(moment) AS timed_rows,
       CAST((2000 * missed_rows + timed_rows) // nullif(2 * timed_rows, 0) * 0.001 AS DECIMAL(24, 3))
           AS missed_share
FROM windows
LEFT JOIN timed USING (table_name)
GROUP BY table_name, window_months
