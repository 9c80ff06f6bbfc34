-- Nulls, distinct values and the most frequent value of each raw column.
WITH names AS (
    SELECT 'raw_users' AS table_name, column_name FROM (DESCRIBE raw_users)
    UNION ALL
    SELECT 'raw_enrollments', column_name FROM (DESCRIBE raw_enrollments)
), cells AS (
    SELECT 'raw_users' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_users)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_enrollments', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_enrollments)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
       count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
