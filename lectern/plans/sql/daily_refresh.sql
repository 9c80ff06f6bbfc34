-- The control totals after the run of 2025-07-15.
WITH rows_of_the_day AS (
    SELECT id FROM raw_users WHERE CAST(registered_at AS DATE) = DATE '2025-07-15'
    UNION ALL
    SELECT id FROM raw_enrollments WHERE CAST(enrolled_at AS DATE) = DATE '2025-07-15'
), users AS (
    FROM raw_users
    UNION ALL
    SELECT id, registered_at, age, city_id, source_id, batch_date
    FROM batch_users
    WHERE batch_date = DATE '2025-07-15' AND NOT EXISTS (FROM rows_of_the_day)
      AND id IS NOT NULL AND id NOT IN (SELECT id FROM raw_users)
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
), enrollments AS (
    FROM raw_enrollments
    UNION ALL
    SELECT id, user_id, course_id, enrolled_at, payment_status, batch_date
    FROM batch_enrollments
    WHERE batch_date = DATE '2025-07-15' AND NOT EXISTS (FROM rows_of_the_day)
      AND id IS NOT NULL AND id NOT IN (SELECT id FROM raw_enrollments)
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
), payments AS (
    SELECT calendar_date
    FROM enrollments
    JOIN dim_calendar ON calendar_date = CAST(enrolled_at AS DATE)
    WHERE payment_status = 'paid' AND calendar_date BETWEEN DATE '2000-01-01' AND DATE '2025-07-15'
), weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', calendar_date) AS DATE) AS monday
    FROM dim_calendar
    WHERE calendar_date >= DATE '2025-03-31'
)
SELECT 'raw.users' AS table_name, count(*) AS total FROM users
UNION ALL SELECT 'raw.enrollments', count(*) FROM enrollments
UNION ALL SELECT 'cdm.registration', count(*) FROM users WHERE registered_at >= DATE '2000-01-02'
UNION ALL SELECT 'bi.registration', count(*) FROM users WHERE registered_at >= DATE '2025-05-01'
UNION ALL SELECT 'cdm.payments', count(*) FROM payments
UNION ALL SELECT 'bi.payments', count(*) FROM payments WHERE calendar_date >= DATE '2025-05-01'
UNION ALL SELECT 'cdm.funnel', count(DISTINCT user_id) FROM enrollments WHERE payment_status = 'paid'
UNION ALL SELECT 'bi.funnel', count(DISTINCT user_id) FROM enrollments WHERE payment_status = 'paid'
UNION ALL SELECT 'cdm.retention', count(*) FROM weeks
UNION ALL SELECT 'bi.retention', count(*) FROM weeks
