-- Distinct enrollments by status in each hour that starts on a quarter hour.
SELECT time_bucket(INTERVAL 15 MINUTE, enrolled_at) - to_minutes(earlier) AS window_start,
       count(*) AS enrollments, count(*) FILTER (payment_status = 'paid') AS paid,
       count(*) FILTER (payment_status = 'free_trial') AS free_trial,
       count(*) FILTER (payment_status = 'unpaid') AS unpaid
FROM (SELECT DISTINCT * FROM raw_enrollments), unnest([0, 15, 30, 45]) AS shifts (earlier)
WHERE enrolled_at IS NOT NULL
GROUP BY ALL
