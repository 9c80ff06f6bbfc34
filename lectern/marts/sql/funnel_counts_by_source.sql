-- The four funnel counts per channel label.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), stages AS (
    SELECT *,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'free_trial') AS tried,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'paid') AS paid
    FROM users u
)
SELECT source, count(*) AS registered_users, count(*) FILTER (tried) AS trial_users,
       count(*) FILTER (tried AND paid) AS trial_and_paid_users, count(*) FILTER (paid) AS paid_users
FROM stages
GROUP BY source
