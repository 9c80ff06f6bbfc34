-- The Kaplan-Meier share of unpaid users per channel, observed through 2025-07-10.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), durations AS (
    SELECT source, min(enrolled_at) IS NOT NULL AS converts,
           coalesce(CAST(min(enrolled_at) AS DATE), DATE '2025-07-10') - CAST(registered_at AS DATE) AS days
    FROM users u
    LEFT JOIN raw_enrollments ON user_id = u.id AND payment_status = 'paid'
        AND enrolled_at >= registered_at AND enrolled_at < DATE '2025-07-11'
    WHERE registered_at < DATE '2025-07-11'
    GROUP BY u.id, source, registered_at
), steps AS (
    SELECT *, (SELECT count(*) FROM durations d
               WHERE d.source IS NOT DISTINCT FROM c.source AND d.days >= c.days) AS at_risk
    FROM (SELECT source, days, count(*) AS converted FROM durations WHERE converts GROUP BY ALL) c
)
SELECT source, CAST(days AS INTEGER) AS days, at_risk, converted,
       product(1 - converted / at_risk) OVER (PARTITION BY source ORDER BY days) AS unpaid_share
FROM steps
