-- Moving hours per athlete and calendar day, and their sums over the last 7 and 28 days.
WITH days AS (
    SELECT athlete_id, CAST(start_date AS DATE) AS day, sum(coalesce(moving_time, 0) / 3600) AS hours
    FROM ({settled_history}) WHERE start_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT athlete_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY athlete_id
),
sums AS (
    SELECT c.athlete_id, c.day, coalesce(sum(d.hours) FILTER (d.day = c.day), 0.0) AS day_hours,
           coalesce(sum(d.hours) FILTER (d.day > c.day - 7), 0.0) AS week_hours, coalesce(sum(d.hours), 0.0) AS month_hours
    FROM calendar c LEFT JOIN days d ON d.athlete_id = c.athlete_id AND d.day BETWEEN c.day - 27 AND c.day
    GROUP BY ALL
)
SELECT *, CASE WHEN month_hours <> 0 THEN (week_hours / 7) / (month_hours / 28) END AS load_ratio FROM sums
