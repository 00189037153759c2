-- Activities that start before an earlier one of the same athlete has ended, and the seconds that both cover.
WITH timed AS (
    SELECT athlete_id, id, start_date, elapsed_time, start_date + to_seconds(elapsed_time) AS ends
    FROM ({settled_history}) WHERE start_date IS NOT NULL AND elapsed_time > 0
),
ahead AS (
    SELECT b.athlete_id, b.id, b.start_date, b.elapsed_time, max(a.ends) AS covered_until, any_value(b.ends) AS ends
    FROM timed a JOIN timed b ON a.athlete_id = b.athlete_id AND (a.start_date, a.id) < (b.start_date, b.id)
    GROUP BY ALL
)
SELECT athlete_id, id, start_date, elapsed_time, CAST(ceil(epoch(least(ends, covered_until)) - epoch(start_date)) AS BIGINT) AS overlap_sec
FROM ahead WHERE covered_until > start_date
