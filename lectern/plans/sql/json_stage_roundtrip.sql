-- Every enrollment row with its price.
SELECT e.*, price
FROM raw_enrollments e
LEFT JOIN dim_courses c ON c.id = course_id
