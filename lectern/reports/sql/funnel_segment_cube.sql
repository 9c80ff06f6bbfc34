-- Funnel counts for every subset of channel, city and age band.
WITH users AS (
    SELECT DISTINCT u.*, source FROM raw_users u LEFT JOIN dim_source s ON s.id = source_id
), stages AS (
    SELECT *,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'free_trial') AS tried,
           EXISTS (FROM raw_enrollments WHERE user_id = u.id AND payment_status = 'paid') AS paid
    FROM users u
), banded AS (
    SELECT *,
           CASE WHEN age >= 45 THEN '45+' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
                WHEN age >= 18 THEN '18-24' WHEN age IS NOT NULL THEN '<18' ELSE 'Unknown' END AS age_group
    FROM stages
)
SELECT grouping(source) = 0 AS by_source, grouping(city_id) = 0 AS by_city, grouping(age_group) = 0 AS by_age,
       source, city_id, age_group, count(*) AS registered_users, count(*) FILTER (tried) AS trial_users,
       count(*) FILTER (tried AND paid) AS trial_and_paid_users, count(*) FILTER (paid) AS paid_users
FROM banded
GROUP BY CUBE (source, city_id, age_group)
HAVING count(*) > 0
