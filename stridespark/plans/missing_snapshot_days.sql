-- Days between the first and last candidate snapshot day that have no candidate snapshot.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
days AS (SELECT DISTINCT TRY_CAST(strptime(left(stamp, 8), '%Y%m%d') AS DATE) AS day FROM cands),
cal AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM days) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT day FROM cal WHERE day NOT IN (SELECT day FROM days WHERE day IS NOT NULL)
