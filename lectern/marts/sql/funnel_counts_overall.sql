-- The four funnel counts for the whole school.
WITH accounts AS (
    SELECT bool_or(payment_status = 'free_trial') AS tried, bool_or(payment_status = 'paid') AS paid
    FROM raw_enrollments
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT (SELECT count(DISTINCT id) FROM raw_users) AS registered_users, count(*) FILTER (tried) AS trial_users,
       count(*) FILTER (tried AND paid) AS trial_and_paid_users, count(*) FILTER (paid) AS paid_users
FROM accounts
