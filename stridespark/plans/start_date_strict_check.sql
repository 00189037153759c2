-- Candidate snapshots with their rows and those whose start date can't be read.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv') AND regexp_matches(entry, '[0-9]{14}')
),
judged AS (
    SELECT entry, coalesce(
        regexp_full_match(start_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        AND TRY_CAST(start_date AS TIMESTAMPTZ) IS NOT NULL, false) AS readable
    FROM snapshot_rows
)
SELECT entry, stamp, count(readable) AS rows, count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (NOT readable) = 0 AS ok,
       entry = (SELECT entry FROM cands ORDER BY stamp DESC, entry LIMIT 1) AS is_newest
FROM cands LEFT JOIN judged USING (entry) GROUP BY entry, stamp
