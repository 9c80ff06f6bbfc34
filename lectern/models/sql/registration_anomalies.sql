-- Each source's daily sign-ups against the 28 days before.
WITH daily AS (
    SELECT CAST(registered_at AS DATE) AS day, source_id, CAST(count(*) AS HUGEINT) AS n
    FROM raw_users
    GROUP BY ALL
), cells AS (
    SELECT calendar_date AS date, g.source_id, coalesce(sum(n) FILTER (day = calendar_date), 0) AS today,
           coalesce(sum(n) FILTER (day < calendar_date), 0) AS total,
           coalesce(sum(n * n) FILTER (day < calendar_date), 0) AS squares
    FROM (FROM dim_calendar, (SELECT DISTINCT source_id FROM raw_users)) g
    LEFT JOIN daily d
        ON d.source_id IS NOT DISTINCT FROM g.source_id AND day BETWEEN calendar_date - 28 AND calendar_date
    GROUP BY ALL
)
SELECT date, source_id, CAST(today AS BIGINT) AS registrations, total / 28 AS baseline_mean,
       sqrt((28 * squares - total * total) / 784) AS baseline_sd,
       CASE WHEN (28 * today - total) * (28 * today - total) <= 9 * (28 * squares - total * total)
                THEN 'normal'
            WHEN 28 * today > total THEN 'spike'
            ELSE 'drop' END AS verdict
FROM cells
