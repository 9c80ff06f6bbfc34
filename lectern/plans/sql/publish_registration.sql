-- March and April as the publish of 2025-05-15 saw them, and everything from May on.
SELECT CAST(registered_at AS DATE) AS date, city_id, source_id,
       CASE WHEN age >= 45 THEN '45+' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
            WHEN age >= 18 THEN '18-24' WHEN age IS NOT NULL THEN '<18' ELSE 'Unknown' END AS age_group,
       count(*) AS users_count
FROM raw_users
WHERE registered_at >= DATE '2025-05-01'
   OR (registered_at >= DATE '2025-03-01' AND load_date <= DATE '2025-05-15')
GROUP BY ALL
