-- Name, start, distance and elapsed minutes of every curated row of the newest snapshot.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
newest AS (SELECT entry FROM cands ORDER BY stamp DESC, entry ASC LIMIT 1)
SELECT name,
       TRY_CAST(rtrim(replace(start_date, 'T', ' '), 'Z') AS TIMESTAMP) AS start_date,
       CAST(round(CAST(CAST(distance / 1000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS distance_km,
       CAST(round(CAST(CAST(elapsed_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS elapsed_time_min
FROM snapshot_rows r JOIN newest n ON r.entry = n.entry
