-- The log of four daily publishes. A served day comes from the latest run whose window held it.
WITH runs AS (
    SELECT CAST(day AS DATE) AS as_of,
           CAST(date_trunc('month', day) - INTERVAL 2 MONTH AS DATE) AS window_start
    FROM generate_series(DATE '2025-05-30', DATE '2025-06-02', INTERVAL 1 DAY) AS days (day)
), cells AS (
    SELECT DISTINCT as_of AS run, calendar_date AS date, course_id
    FROM runs
    JOIN dim_calendar ON calendar_date >= window_start
    LEFT JOIN raw_enrollments
        ON CAST(enrolled_at AS DATE) = calendar_date AND payment_status = 'paid' AND load_date <= as_of
), lifetimes AS (
    SELECT *, (SELECT min(as_of) FROM runs WHERE as_of > run AND window_start <= date) AS deleted_on
    FROM cells
)
SELECT as_of, window_start,
       count(*) FILTER (deleted_on = as_of) AS rows_deleted, count(*) FILTER (run = as_of) AS rows_inserted,
       min(date) FILTER (run = as_of) AS first_date, max(date) FILTER (run = as_of) AS last_date,
       count(run) FILTER (deleted_on IS NULL OR deleted_on > as_of) AS rows_served
FROM runs
LEFT JOIN lifetimes ON run <= as_of
GROUP BY as_of, window_start
