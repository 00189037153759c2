-- Numeric coordinates of each distinct activity of the newest snapshot.
WITH cands AS (
    SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp
    FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
),
newest AS (SELECT entry FROM cands ORDER BY stamp DESC, entry ASC LIMIT 1),
one AS (
    SELECT id, min({'s': start_latlng, 'e': end_latlng}) AS c
    FROM snapshot_rows r JOIN newest n ON r.entry = n.entry
    GROUP BY id
),
pat AS (SELECT '^\[\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*,\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*\]$' AS p)
SELECT id,
       TRY_CAST(regexp_extract(trim(c.s), p, 1) AS DOUBLE) AS start_lat,
       TRY_CAST(regexp_extract(trim(c.s), p, 2) AS DOUBLE) AS start_lng,
       TRY_CAST(regexp_extract(trim(c.e), p, 1) AS DOUBLE) AS end_lat,
       TRY_CAST(regexp_extract(trim(c.e), p, 2) AS DOUBLE) AS end_lng
FROM one, pat
