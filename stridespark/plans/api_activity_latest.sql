-- Latest version of every activity found in the records of clean account-runs:
-- latest page fetch, then greatest kudos_count; with run and account counts.
WITH att AS (
    SELECT DISTINCT account, run_stamp, page, per_page, fetched_at, status, body FROM api_pages
),
cnt AS (
    SELECT account, run_stamp, page, count(*) AS attempts, max(fetched_at) AS last_at
    FROM att GROUP BY account, run_stamp, page
),
top AS (
    SELECT a.account, a.run_stamp, a.page, count(*) AS n, any_value(a.status) AS status,
           any_value(a.per_page) AS per_page, any_value(a.body) AS body
    FROM att a JOIN cnt c ON a.account = c.account AND a.run_stamp = c.run_stamp AND a.page = c.page
    WHERE a.fetched_at = c.last_at
    GROUP BY a.account, a.run_stamp, a.page
),
checked AS (
    SELECT c.account, c.run_stamp, c.page, c.attempts, c.last_at AS fetched_at, t.n, t.status, t.per_page, t.body,
           CASE
               WHEN t.n > 1 THEN 'conflict'
               WHEN t.status <> 200 THEN 'http_error'
               WHEN NOT coalesce(json_valid(t.body), false) THEN 'malformed'
               WHEN json_type(CAST(t.body AS JSON)) <> 'ARRAY' THEN 'not_array'
               WHEN len(list_filter(CAST(json_extract(CAST(t.body AS JSON), '$[*]') AS JSON[]),
                                    lambda x: json_type(x) <> 'OBJECT')) > 0 THEN 'not_array'
               ELSE 'ok'
           END AS verdict
    FROM cnt c JOIN top t ON c.account = t.account AND c.run_stamp = t.run_stamp AND c.page = t.page
),
verdicts AS (
    SELECT account, run_stamp, page, attempts, fetched_at,
           CASE WHEN n > 1 THEN NULL ELSE status END AS status,
           CASE WHEN n > 1 THEN NULL ELSE per_page END AS per_page,
           verdict,
           CASE WHEN verdict = 'ok' THEN CAST(json_array_length(CAST(body AS JSON)) AS BIGINT) END AS records,
           body
    FROM checked
),
runs AS (
    SELECT account, run_stamp, count(*) AS pages, count(*) FILTER (WHERE verdict <> 'ok') AS bad_pages,
           count(*) FILTER (WHERE verdict <> 'ok') = 0 AS clean
    FROM verdicts GROUP BY account, run_stamp
),
kept AS (
    SELECT v.* FROM verdicts v JOIN runs r ON v.account = r.account AND v.run_stamp = r.run_stamp WHERE r.clean
),
recs AS (
    SELECT account, run_stamp, fetched_at, unnest(CAST(json_extract(CAST(body AS JSON), '$[*]') AS JSON[])) AS rec
    FROM kept
),
fields AS (
    SELECT CAST(json_extract(rec, '$.id') AS BIGINT) AS id,
           CAST(json_extract(rec, '$.athlete.id') AS BIGINT) AS athlete_id,
           json_extract_string(rec, '$.name') AS name,
           json_extract_string(rec, '$.sport_type') AS sport_type,
           TRY_CAST(rtrim(replace(json_extract_string(rec, '$.start_date'), 'T', ' '), 'Z') AS TIMESTAMP) AS start_date,
           CAST(json_extract(rec, '$.distance') AS DOUBLE) AS distance,
           CAST(json_extract(rec, '$.moving_time') AS BIGINT) AS moving_time,
           CAST(json_extract(rec, '$.kudos_count') AS BIGINT) AS kudos_count,
           fetched_at, run_stamp, account
    FROM recs
),
best AS (
    SELECT id,
           arg_max(struct_pack(athlete_id := athlete_id, name := name, sport_type := sport_type, start_date := start_date,
                               distance := distance, moving_time := moving_time, kudos_count := kudos_count,
                               last_fetched_at := fetched_at),
                   struct_pack(f := fetched_at, k := kudos_count, athlete_id := struct_pack(n := athlete_id IS NOT NULL, v := athlete_id), name := struct_pack(n := name IS NOT NULL, v := name), sport_type := struct_pack(n := sport_type IS NOT NULL, v := sport_type), start_date := struct_pack(n := start_date IS NOT NULL, v := start_date), distance := struct_pack(n := distance IS NOT NULL, v := distance), moving_time := struct_pack(n := moving_time IS NOT NULL, v := moving_time))) AS b,
           count(DISTINCT run_stamp) AS runs, count(DISTINCT account) AS accounts
    FROM fields GROUP BY id
)
SELECT id, b.athlete_id AS athlete_id, b.name AS name, b.sport_type AS sport_type, b.start_date AS start_date,
       b.distance AS distance, b.moving_time AS moving_time, b.kudos_count AS kudos_count,
       b.last_fetched_at AS last_fetched_at, runs, accounts
FROM best
