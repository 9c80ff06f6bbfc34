-- The days and courses whose payments differ once the corrections are merged.
WITH corrections AS (
    FROM batch_enrollments
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, seq DESC) = 1
), states AS (
    SELECT 'before' AS state, * FROM raw_enrollments
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM raw_enrollments WHERE id NOT IN (SELECT id FROM corrections)
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM corrections
)
SELECT calendar_date AS date, course_id,
       count(*) FILTER (state = 'before') AS payments_before,
       count(*) FILTER (state = 'after') AS payments_after,
       CAST(coalesce(sum(if(state = 'after', price, -price)), 0) AS DECIMAL(22, 2)) AS revenue_change
FROM states
JOIN dim_calendar ON calendar_date = CAST(enrolled_at AS DATE)
LEFT JOIN dim_courses c ON c.id = course_id
WHERE payment_status = 'paid'
GROUP BY ALL
HAVING payments_before <> payments_after
