-- The three highest-earning courses per month and city.
WITH cells AS (
    SELECT CAST(date_trunc('month', enrolled_at) AS DATE) AS month, city_id, course_id, count(*) AS payments,
           CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS revenue
    FROM raw_enrollments
    JOIN (SELECT DISTINCT id, city_id FROM raw_users) u ON u.id = user_id
    JOIN dim_courses c ON c.id = course_id
    WHERE payment_status = 'paid' AND enrolled_at IS NOT NULL
    GROUP BY ALL
)
SELECT month, city_id,
       CAST(rank() OVER (PARTITION BY month, city_id ORDER BY revenue DESC, course_id) AS INTEGER) AS place,
       course_id, payments, revenue
FROM cells
QUALIFY place <= 3
