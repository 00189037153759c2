-- Per curated output folder: CSV part count, whether it is exactly one, and that part.
SELECT entry,
       count(*) FILTER (WHERE ends_with(path, '.csv')) AS csv_files,
       count(*) FILTER (WHERE ends_with(path, '.csv')) = 1 AS ok,
       CASE WHEN count(*) FILTER (WHERE ends_with(path, '.csv')) = 1
            THEN min(path) FILTER (WHERE ends_with(path, '.csv')) END AS csv_path
FROM snapshot_files
WHERE starts_with(entry, 'transformed_activity_data')
GROUP BY entry
