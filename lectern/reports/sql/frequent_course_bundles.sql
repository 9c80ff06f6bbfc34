-- Frequent sets of courses, grown one course at a time from the sets that are frequent themselves.
WITH RECURSIVE taken AS (
    SELECT DISTINCT user_id, course_id
    FROM raw_enrollments
    WHERE user_id IS NOT NULL AND course_id IN (SELECT id FROM dim_courses)
), needed AS (
    SELECT greatest(10, (count(DISTINCT user_id) + 499) // 500) FROM taken
), holders (user_id, bundle) AS (
    SELECT user_id, [course_id] FROM taken
    UNION ALL
    SELECT user_id, list_append(bundle, course_id)
    FROM holders
    JOIN taken USING (user_id)
    WHERE course_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, course_id) >= (FROM needed)
)
SELECT array_to_string(bundle, ',') AS courses, CAST(len(bundle) AS INTEGER) AS course_count,
       count(*) AS user_count
FROM holders
WHERE len(bundle) > 1
GROUP BY bundle
