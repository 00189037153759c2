-- What is stored of each athlete none of whose accounts is enabled.
WITH gone AS (SELECT athlete_id, count(*) AS accounts FROM accounts GROUP BY athlete_id HAVING NOT bool_or(enabled)),
held AS (
    SELECT athlete_id, count(DISTINCT entry) AS snapshots, count(*) AS rows, count(DISTINCT id) AS activities
    FROM snapshot_rows GROUP BY athlete_id
),
fetched AS (SELECT a.athlete_id, count(*) AS pages FROM api_pages p JOIN accounts a USING (account) GROUP BY a.athlete_id),
merged AS (SELECT athlete_id, count(*) AS history_rows FROM ({settled_history}) GROUP BY athlete_id)
SELECT athlete_id, accounts, coalesce(snapshots, 0) AS snapshots, coalesce(rows, 0) AS rows, coalesce(activities, 0) AS activities,
       coalesce(pages, 0) AS pages, coalesce(history_rows, 0) AS history_rows
FROM gone LEFT JOIN held USING (athlete_id) LEFT JOIN fetched USING (athlete_id) LEFT JOIN merged USING (athlete_id)
