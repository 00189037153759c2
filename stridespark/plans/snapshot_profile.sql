-- Per candidate snapshot: rows, distinct activities and athletes, repeated ids, start range, newest flag.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
newest AS (SELECT entry FROM cands ORDER BY stamp DESC, entry ASC LIMIT 1),
r AS (
    SELECT r.entry, r.id, r.athlete_id,
           TRY_CAST(rtrim(replace(r.start_date, 'T', ' '), 'Z') AS TIMESTAMP) AS ts
    FROM snapshot_rows r JOIN cands c ON r.entry = c.entry
),
per_id AS (SELECT entry, id, count(*) AS n FROM r GROUP BY entry, id),
agg AS (
    SELECT entry, count(*) AS rows, count(DISTINCT id) AS activities, count(DISTINCT athlete_id) AS athletes,
           min(ts) AS first_start, max(ts) AS last_start
    FROM r GROUP BY entry
),
rep AS (SELECT entry, count(*) FILTER (WHERE n > 1 AND id IS NOT NULL) AS repeated_ids FROM per_id GROUP BY entry)
SELECT c.entry, c.stamp,
       coalesce(a.rows, 0) AS rows, coalesce(a.activities, 0) AS activities,
       coalesce(a.athletes, 0) AS athletes, coalesce(p.repeated_ids, 0) AS repeated_ids,
       a.first_start, a.last_start,
       c.entry = (SELECT entry FROM newest) AS is_newest
FROM cands c LEFT JOIN agg a ON a.entry = c.entry LEFT JOIN rep p ON p.entry = c.entry
