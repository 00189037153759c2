-- Every row of every candidate snapshot, curated, with its entry, stamp, id and athlete.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
base AS (
    SELECT r.*, c.stamp,
           CAST(round(CAST(CAST(r.average_speed * 3.6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS kmh
    FROM snapshot_rows r JOIN cands c ON r.entry = c.entry
)
SELECT entry, stamp, id, athlete_id, name,
       TRY_CAST(rtrim(replace(start_date, 'T', ' '), 'Z') AS TIMESTAMP) AS start_date,
       CAST(round(CAST(CAST(distance / 1000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS distance_km,
       CAST(round(CAST(CAST(moving_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS moving_time_min,
       CAST(round(CAST(CAST(elapsed_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS elapsed_time_min,
       kmh AS average_speed_km,
       CAST(round(CAST(CAST(max_speed * 3.6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS max_speed_km,
       CAST(round(CAST(CAST(average_cadence * 2 AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS average_cadence_reelle,
       CAST(round(CAST(CAST(60 / nullif(kmh, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS allure_min_km
FROM base
