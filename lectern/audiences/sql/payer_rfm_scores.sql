-- Scores from 1 to 5 by the share of payers who are strictly worse.
WITH payments AS (
    SELECT user_id, CAST(enrolled_at AS DATE) AS day, coalesce(price, 0) AS price
    FROM raw_enrollments
    LEFT JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
), payers AS (
    SELECT user_id, CAST(DATE '2025-07-15' - max(day) AS INTEGER) AS recency_days, count(*) AS payments,
           CAST(sum(price) AS DECIMAL(22, 2)) AS revenue
    FROM payments
    WHERE user_id IS NOT NULL AND day <= DATE '2025-07-15'
    GROUP BY user_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM payers
