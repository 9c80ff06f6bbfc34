-- First trials whose two weeks ended without a payment by 2025-07-10.
WITH trials AS (
    SELECT user_id, course_id, min(enrolled_at) AS trial_at, min(enrolled_at) + INTERVAL 14 DAY AS lapsed_at
    FROM raw_enrollments
    WHERE payment_status = 'free_trial' AND user_id IS NOT NULL AND course_id IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM trials t
WHERE lapsed_at < DATE '2025-07-11'
  AND NOT EXISTS (FROM raw_enrollments e
                  WHERE e.user_id = t.user_id AND e.course_id = t.course_id AND payment_status = 'paid'
                    AND enrolled_at BETWEEN trial_at AND lapsed_at)
