-- Every stored row of landing entries whose name ends with '.csv'.
SELECT entry, id, name, distance, moving_time, elapsed_time, start_date, kudos_count, athlete_id
FROM snapshot_rows
WHERE entry IN (SELECT entry FROM snapshot_files WHERE ends_with(entry, '.csv'))
