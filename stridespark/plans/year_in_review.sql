-- Each athlete's year: totals, longest series of active days, longest activity, most used gear.
WITH dated AS (SELECT *, year(start_date) AS year, CAST(start_date AS DATE) AS day FROM ({settled_history}) WHERE start_date IS NOT NULL),
days AS (SELECT DISTINCT athlete_id, year, day FROM dated),
series AS (
    SELECT athlete_id, year, min(day) AS first, count(*) AS n
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY athlete_id, year ORDER BY day) AS INTEGER) AS part FROM days)
    GROUP BY athlete_id, year, part
),
streaks AS (SELECT athlete_id, year, sum(n) AS active_days, max(n) AS streak_days, arg_max(first, (n, first)) AS streak_start FROM series GROUP BY ALL),
gear AS (
    SELECT athlete_id, year, gear_id, row_number() OVER (PARTITION BY athlete_id, year ORDER BY count(*) DESC, gear_id) AS place
    FROM dated WHERE gear_id IS NOT NULL GROUP BY athlete_id, year, gear_id
)
SELECT athlete_id, CAST(year AS INTEGER) AS year, count(*) AS activities, any_value(active_days) AS active_days, sum(distance / 1000) AS distance_km,
       any_value(streak_days) AS streak_days, any_value(streak_start) AS streak_start,
       arg_min(id, (-coalesce(distance, '-inf'::DOUBLE), id)) AS longest_id, any_value(g.gear_id) AS top_gear
FROM dated JOIN streaks USING (athlete_id, year) LEFT JOIN (FROM gear WHERE place = 1) g USING (athlete_id, year)
GROUP BY athlete_id, year
