-- Enrollments from 10 to 300 minutes after their user's sign-up.
SELECT DISTINCT e.id AS enrollment_id, user_id, course_id, payment_status, source_id,
       (epoch_us(enrolled_at) - epoch_us(registered_at)) // 1000000 AS delay_seconds
FROM raw_enrollments e
JOIN raw_users u ON u.id = user_id
WHERE enrolled_at BETWEEN registered_at + INTERVAL 10 MINUTE AND registered_at + INTERVAL 300 MINUTE
