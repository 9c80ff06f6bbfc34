-- The enrollments outside the rolling window.
SELECT *
FROM raw_enrollments
WHERE enrolled_at IS NULL OR enrolled_at < DATE '2025-05-01'
