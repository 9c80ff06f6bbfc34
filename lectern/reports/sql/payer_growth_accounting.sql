-- Each week's payers as new, retained or returned, and those who lapsed.
WITH weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', calendar_date) AS DATE) AS week_start FROM dim_calendar
), active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', enrolled_at) AS DATE) AS week
    FROM raw_enrollments
    WHERE payment_status = 'paid' AND user_id IS NOT NULL
), standings AS (
    SELECT week_start, user_id, bool_or(week = week_start) AS this_week,
           bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS earlier
    FROM weeks
    LEFT JOIN active ON week <= week_start
    GROUP BY ALL
)
SELECT week_start, count(*) FILTER (this_week) AS active_payers,
       count(*) FILTER (this_week AND NOT earlier) AS new_payers,
       count(*) FILTER (this_week AND last_week) AS retained_payers,
       count(*) FILTER (this_week AND earlier AND NOT last_week) AS returned_payers,
       count(*) FILTER (last_week AND NOT this_week) AS lapsed_payers
FROM standings
GROUP BY week_start
