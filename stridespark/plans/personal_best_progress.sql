-- Runs over a race distance that beat all earlier ones of the athlete.
WITH races(race, low, high) AS (VALUES ('5k', 5000, 5250), ('10k', 10000, 10500), ('half', 21097.5, 22152.375), ('marathon', 42195, 44304.75)),
runs AS (
    SELECT athlete_id, race, id, start_date, distance, moving_time
    FROM ({settled_history}) JOIN races ON distance BETWEEN low AND high
    WHERE sport_type = 'Run' AND start_date IS NOT NULL AND moving_time > 0
),
compared AS (
    SELECT *, min(moving_time) OVER (PARTITION BY athlete_id, race ORDER BY start_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS former,
           min(moving_time) OVER (PARTITION BY athlete_id, race) AS best
    FROM runs
)
SELECT athlete_id, race, id, start_date, distance, moving_time, former - moving_time AS gain_sec, moving_time = best AS is_current
FROM compared WHERE former IS NULL OR moving_time < former
