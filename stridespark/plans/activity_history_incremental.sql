-- The settled history, with what the snapshots that arrived from December 2024 on did to each id.
WITH arrivals AS (
    SELECT entry, max(modification_time) >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS late FROM snapshot_files
    WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv') AND regexp_matches(entry, '[0-9]{14}')
    GROUP BY entry
)
SELECT h.*, c.change FROM ({settled_history}) h
JOIN (
    SELECT id, CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END AS change
    FROM snapshot_rows JOIN arrivals USING (entry) GROUP BY id
) c USING (id)
