-- The history with the names of each athlete's first account and the curated metrics.
WITH athletes AS (
    SELECT athlete_id, arg_min(struct_pack(d := display_name, h := home_city), (created_at, account)) AS a, count(*) AS accounts FROM accounts GROUP BY athlete_id
),
speeds AS (SELECT *, CAST(round(CAST(CAST(average_speed * 3.6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS kmh FROM ({settled_history}))
SELECT id, athlete_id, a.d AS display_name, a.h AS home_city, coalesce(accounts, 0) AS accounts, name, sport_type, start_date, gear_id,
       CAST(round(CAST(CAST(distance / 1000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS distance_km,
       CAST(round(CAST(CAST(moving_time / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS moving_time_min,
       kmh AS average_speed_km,
       CAST(round(CAST(CAST(60 / nullif(kmh, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS allure_min_km
FROM speeds LEFT JOIN athletes USING (athlete_id)
