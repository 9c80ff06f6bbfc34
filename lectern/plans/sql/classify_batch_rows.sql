-- What a load would make of each incoming enrollment.
SELECT seq, id,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN EXISTS (FROM raw_enrollments e
                         WHERE e.id = b.id
                           AND e.user_id IS NOT DISTINCT FROM b.user_id
                           AND e.course_id IS NOT DISTINCT FROM b.course_id
                           AND e.enrolled_at IS NOT DISTINCT FROM b.enrolled_at
                           AND e.payment_status IS NOT DISTINCT FROM b.payment_status) THEN 'unchanged'
            WHEN id IN (SELECT id FROM raw_enrollments) THEN 'changed'
            WHEN row_number() OVER (PARTITION BY id ORDER BY batch_date, seq) > 1 THEN 'repeat'
            ELSE 'new' END AS outcome
FROM batch_enrollments b
