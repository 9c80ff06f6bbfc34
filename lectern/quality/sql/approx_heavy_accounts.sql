-- The users who hold at least 0.5% of the enrollment rows that have a user.
SELECT user_id, count(*) AS enrollments
FROM raw_enrollments
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING 200 * count(*) >= (SELECT count(user_id) FROM raw_enrollments)
