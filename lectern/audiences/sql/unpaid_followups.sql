-- Each unpaid enrollment with the earliest payment at or after it.
SELECT u.id, u.user_id, u.course_id, u.enrolled_at, p.id AS paid_id, p.enrolled_at AS paid_at,
       CAST(if(p.id IS NULL, coalesce(price, 0), 0) AS DECIMAL(12, 2)) AS open_amount
FROM raw_enrollments u
LEFT JOIN raw_enrollments p ON p.user_id = u.user_id AND p.course_id = u.course_id
    AND p.payment_status = 'paid' AND p.enrolled_at >= u.enrolled_at
LEFT JOIN dim_courses c ON c.id = u.course_id
WHERE u.payment_status = 'unpaid'
  AND u.user_id IS NOT NULL AND u.course_id IS NOT NULL AND u.enrolled_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY p.enrolled_at, p.id) = 1
