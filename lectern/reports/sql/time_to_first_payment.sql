-- Order statistics of the seconds from sign-up to first payment, per channel.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), payers AS (
    SELECT u.id, source, min(epoch_us(enrolled_at) - epoch_us(registered_at)) // 1000000 AS delay
    FROM users u
    JOIN raw_enrollments ON user_id = u.id AND payment_status = 'paid' AND enrolled_at >= registered_at
    GROUP BY ALL
)
SELECT source, n AS payers, delays[(n + 1) // 2] AS median_seconds, delays[(9 * n + 9) // 10] AS p90_seconds,
       delays[n] AS max_seconds
FROM (SELECT source, count(*) AS n, list(delay ORDER BY delay) AS delays FROM payers GROUP BY source)
