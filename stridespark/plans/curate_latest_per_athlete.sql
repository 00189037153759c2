-- For each athlete, their rows of the latest candidate snapshot holding any of them, curated.
-- Snapshot order: stamp, and at equal stamps the smaller entry is later.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
ordered AS (SELECT entry, stamp, row_number() OVER (ORDER BY stamp, entry DESC) AS seq FROM cands),
tagged AS (SELECT r.*, o.seq FROM snapshot_rows r JOIN ordered o ON r.entry = o.entry),
chosen AS (SELECT athlete_id, max(seq) AS seq FROM tagged GROUP BY athlete_id),
base AS (
    SELECT t.*,
           CAST(round(CAST(CAST(t.average_speed * 3.6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS kmh
    FROM tagged t JOIN chosen c ON t.athlete_id = c.athlete_id AND t.seq = c.seq
)
SELECT athlete_id, entry, id, name,
       TRY_CAST(rtrim(replace(start_date, 'T', ' '), 'Z') AS TIMESTAMP) AS start_date,
       CAST(round(CAST(CAST(distance / 1000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS distance_km,
       CAST(round(CAST(CAST(moving_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS moving_time_min,
       CAST(round(CAST(CAST(elapsed_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS elapsed_time_min,
       kmh AS average_speed_km,
       CAST(round(CAST(CAST(60 / nullif(kmh, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS allure_min_km,
       kudos_count
FROM base
