-- Runs of a user's enrollments that are at most 30 minutes apart.
WITH marked AS (
    SELECT *, enrolled_at > lag(enrolled_at) OVER (PARTITION BY user_id ORDER BY enrolled_at, id)
                            + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM raw_enrollments)
    WHERE user_id IS NOT NULL AND enrolled_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY enrolled_at, id) AS session_no
    FROM marked
)
SELECT user_id, min(enrolled_at) AS started_at, max(enrolled_at) AS ended_at, count(*) AS enrollments,
       count(*) FILTER (payment_status = 'paid') AS payments
FROM numbered
GROUP BY user_id, session_no
