-- Distinct users per sign-up week.
SELECT CAST(date_trunc('week', registered_at) AS DATE) AS cohort_week, count(DISTINCT id) AS cohort_size
FROM raw_users
WHERE registered_at IS NOT NULL
GROUP BY ALL
