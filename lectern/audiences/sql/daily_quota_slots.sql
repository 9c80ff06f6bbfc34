-- Each calendar day's slots, filled by its earliest sign-ups.
WITH days AS (
    SELECT calendar_date AS date, ((calendar_date - DATE '2025-07-15') % 60 + 60) % 60 AS i FROM dim_calendar
), quotas AS (
    SELECT date, if(i = 59, 7, greatest(1, floor(4 + 4 * i / 59 + 1.5 * sin(4 * pi() * i / 59)))) AS quota
    FROM days
), signups AS (
    SELECT CAST(registered_at AS DATE) AS date, id AS user_id,
           row_number() OVER (PARTITION BY CAST(registered_at AS DATE) ORDER BY registered_at, id) AS slot_no
    FROM (SELECT DISTINCT * FROM raw_users)
)
SELECT date, CAST(slot_no AS INTEGER) AS slot_no, user_id
FROM (SELECT date, unnest(generate_series(1, CAST(quota AS BIGINT))) AS slot_no FROM quotas)
LEFT JOIN signups USING (date, slot_no)
