-- The funnel stages of each registered user.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), stages AS (
    SELECT *,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'free_trial') AS tried,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'paid') AS paid
    FROM users u
)
SELECT id AS user_id, source, tried AS had_trial, paid AS has_paid, tried AND paid AS trial_and_paid,
       (SELECT min(enrolled_at) FROM raw_enrollments e
        WHERE e.user_id = s.id AND payment_status = 'free_trial') AS first_trial_at,
       (SELECT min(enrolled_at) FROM raw_enrollments e
        WHERE e.user_id = s.id AND payment_status = 'paid') AS first_paid_at
FROM stages s
