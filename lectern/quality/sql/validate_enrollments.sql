-- One row per enrollment id and problem.
SELECT id, 'repeated' AS problem FROM raw_enrollments GROUP BY id HAVING count(*) > 1
UNION SELECT id, 'no_user' FROM raw_enrollments WHERE user_id IS NULL
UNION SELECT id, 'unknown_user' FROM raw_enrollments
      WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM raw_users)
UNION SELECT id, 'no_course' FROM raw_enrollments WHERE course_id IS NULL
UNION SELECT id, 'unknown_course' FROM raw_enrollments
      WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM dim_courses)
UNION SELECT id, 'no_time' FROM raw_enrollments WHERE enrolled_at IS NULL
UNION SELECT id, 'outside_calendar' FROM raw_enrollments
      WHERE enrolled_at IS NOT NULL AND CAST(enrolled_at AS DATE) NOT IN (FROM dim_calendar)
UNION SELECT e.id, 'before_registration' FROM raw_enrollments e JOIN raw_users u ON u.id = user_id
      WHERE enrolled_at < registered_at
UNION SELECT id, 'bad_status' FROM raw_enrollments
      WHERE coalesce(payment_status, '') NOT IN ('paid', 'free_trial', 'unpaid')
