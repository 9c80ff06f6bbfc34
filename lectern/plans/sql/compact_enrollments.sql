-- Each enrollment once, with its month and its number of copies.
SELECT *, CAST(date_trunc('month', enrolled_at) AS DATE) AS month, count(*) AS copies
FROM raw_enrollments
GROUP BY ALL
