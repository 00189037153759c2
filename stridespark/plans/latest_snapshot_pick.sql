-- The newest candidate snapshot with the number of listed files and stored rows under it.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
newest AS (SELECT entry, stamp FROM cands ORDER BY stamp DESC, entry ASC LIMIT 1)
SELECT n.entry, n.stamp,
       (SELECT count(*) FROM snapshot_files f WHERE f.entry = n.entry) AS files,
       (SELECT count(*) FROM snapshot_rows r WHERE r.entry = n.entry) AS rows
FROM newest n
