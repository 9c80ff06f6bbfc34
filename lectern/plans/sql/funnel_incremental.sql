-- The per-channel funnel, rebuilt from the rows known after each load.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), stages AS (
    SELECT as_of, source,
           EXISTS (FROM raw_enrollments e
                   WHERE user_id = u.id AND e.load_date <= as_of AND payment_status = 'free_trial') AS tried,
           EXISTS (FROM raw_enrollments e
                   WHERE user_id = u.id AND e.load_date <= as_of AND payment_status = 'paid') AS paid
    FROM users u, unnest([DATE '2025-05-15', DATE '2025-06-15', DATE '2025-07-15']) AS loads (as_of)
    WHERE u.load_date <= as_of
)
SELECT as_of, source, count(*) AS registered_users, count(*) FILTER (tried) AS trial_users,
       count(*) FILTER (tried AND paid) AS trial_and_paid_users, count(*) FILTER (paid) AS paid_users
FROM stages
GROUP BY as_of, source
