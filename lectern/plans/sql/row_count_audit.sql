-- The rows of both raw tables.
SELECT 1 AS id, (SELECT count(*) FROM raw_users) AS users_row_count,
       (SELECT count(*) FROM raw_enrollments) AS enrollments_row_count
