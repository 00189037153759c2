-- Labels of dated curated activities held by two or more rows.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
newest AS (SELECT entry FROM cands ORDER BY stamp DESC, entry ASC LIMIT 1),
curated AS (
    SELECT nullif(name, '') AS name,
           TRY_CAST(rtrim(replace(start_date, 'T', ' '), 'Z') AS TIMESTAMP) AS start_date,
           CAST(round(CAST(CAST(distance / 1000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS distance_km,
           CAST(round(CAST(CAST(elapsed_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS elapsed_time_min,
           CAST(round(CAST(CAST(60 / nullif(CAST(round(CAST(CAST(average_speed * 3.6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS allure_min_km,
           kudos_count
    FROM snapshot_rows r JOIN newest n ON r.entry = n.entry
),
labelled AS (
    SELECT start_date, strftime(start_date, '%Y-%m-%d') || ' - ' || name AS date_nom_course
    FROM curated WHERE start_date IS NOT NULL
)
SELECT date_nom_course, count(*) AS rows, count(DISTINCT start_date) AS distinct_starts
FROM labelled WHERE date_nom_course IS NOT NULL
GROUP BY date_nom_course HAVING count(*) >= 2
