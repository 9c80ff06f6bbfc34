-- The four funnel steps per channel and overall. Ratios are worked out in whole thousandths, since floats
-- miss ties.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), stages AS (
    SELECT *,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'free_trial') AS tried,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'paid') AS paid
    FROM users u
), accounts AS (
    SELECT bool_or(payment_status = 'free_trial') AS tried, bool_or(payment_status = 'paid') AS paid
    FROM raw_enrollments
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), counts (source, r, t, b, p) AS (
    SELECT source, count(*), count(*) FILTER (tried), count(*) FILTER (tried AND paid), count(*) FILTER (paid)
    FROM stages
    GROUP BY source
    UNION ALL
    SELECT 'общая', (SELECT count(DISTINCT id) FROM raw_users),
           count(*) FILTER (tried), count(*) FILTER (tried AND paid), count(*) FILTER (paid)
    FROM accounts
)
SELECT source, step_number, funnel_step, n AS users_count,
       CAST((2000 * n + base) // nullif(2 * base, 0) * 0.001 AS DECIMAL(24, 3)) AS cv_from_prev,
       CAST(if(step_number = 1, 1000, (2000 * n + r) // nullif(2 * r, 0)) * 0.001 AS DECIMAL(24, 3))
           AS cv_from_reg
FROM counts, LATERAL (
    VALUES (1, 'registration', r, NULL), (2, 'free_trial', t, r),
           (3, 'free_trial_to_paid', b, t), (4, 'paid', p, r)
) AS steps (step_number, funnel_step, n, base)
