-- The activity history in which equally late versions of an id are settled by their values, greatest first.
SELECT id, athlete_id, name, sport_type, start_date, distance, moving_time, elapsed_time, total_elevation_gain,
       average_speed, kudos_count, gear_id, first_stamp, stamp AS last_stamp, entry AS last_entry, snapshots
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY stamp DESC, entry, kudos_count DESC NULLS LAST, athlete_id DESC NULLS LAST, name DESC NULLS LAST, sport_type DESC NULLS LAST,
                 start_date DESC NULLS LAST, distance DESC NULLS LAST, moving_time DESC NULLS LAST, elapsed_time DESC NULLS LAST,
                 total_elevation_gain DESC NULLS LAST, average_speed DESC NULLS LAST, gear_id DESC NULLS LAST
    ) AS place
    FROM (
        SELECT * REPLACE (TRY_CAST(start_date AS TIMESTAMPTZ) AS start_date)
        FROM snapshot_rows
        JOIN (
            SELECT DISTINCT entry, regexp_extract(entry, '[0-9]{14}', 0) AS stamp FROM snapshot_files
            WHERE starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv') AND regexp_matches(entry, '[0-9]{14}')
        ) USING (entry)
    )
)
JOIN (
    SELECT id, min(regexp_extract(entry, '[0-9]{14}', 0)) AS first_stamp, count(DISTINCT entry) AS snapshots
    FROM snapshot_rows
    WHERE entry IN (SELECT entry FROM snapshot_files) AND starts_with(entry, 'my_activity_data') AND ends_with(entry, '.csv')
      AND regexp_matches(entry, '[0-9]{14}')
    GROUP BY id
) USING (id)
WHERE place = 1
