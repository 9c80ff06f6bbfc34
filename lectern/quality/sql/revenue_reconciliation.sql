-- Rows that look like payments, by month and by why they do or do not add revenue.
SELECT CAST(date_trunc('month', enrolled_at) AS DATE) AS month,
       CASE WHEN payment_status <> 'paid' THEN 'status_variant'
            WHEN enrolled_at IS NULL THEN 'no_time'
            WHEN calendar_date IS NULL THEN 'outside_calendar'
            WHEN c.id IS NULL THEN 'unknown_course'
            WHEN price IS NULL THEN 'no_price'
            ELSE 'counted' END AS reason,
       count(*) AS row_count, CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS amount,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       CAST(coalesce(sum(price) FILTER (copy_no > 1), 0) AS DECIMAL(22, 2)) AS repeated_amount
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS copy_no FROM raw_enrollments)
LEFT JOIN dim_courses c ON c.id = course_id
LEFT JOIN dim_calendar ON calendar_date = CAST(enrolled_at AS DATE)
WHERE regexp_full_match(payment_status, ' *[pP][aA][iI][dD] *')
GROUP BY ALL
