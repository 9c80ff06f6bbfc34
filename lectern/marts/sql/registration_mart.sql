-- Sign-up rows per day, city, channel and age band.
SELECT CAST(registered_at AS DATE) AS date, city_id, source_id,
       CASE WHEN age >= 45 THEN '45+' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
            WHEN age >= 18 THEN '18-24' WHEN age IS NOT NULL THEN '<18' ELSE 'Unknown' END AS age_group,
       count(*) AS users_count
FROM raw_users
WHERE CAST(registered_at AS DATE) > DATE '2000-01-01'
GROUP BY ALL
