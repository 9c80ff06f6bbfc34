-- Each month's revenue by the payer's channel.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), payments AS (
    SELECT user_id, CAST(enrolled_at AS DATE) AS day, coalesce(price, 0) AS price
    FROM raw_enrollments
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
), cells AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, source, count(*) AS payments,
           count(DISTINCT user_id) AS payers, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
           CAST(100 * sum(price) AS HUGEINT) AS cents
    FROM payments
    LEFT JOIN users ON id = user_id
    GROUP BY ALL
)
SELECT month, source, payments, payers, revenue,
       CAST((2000 * cents + total) // nullif(2 * total, 0) * 0.001 AS DECIMAL(24, 3)) AS revenue_share
FROM (SELECT *, sum(cents) OVER (PARTITION BY month) AS total FROM cells)
