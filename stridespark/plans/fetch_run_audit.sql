-- Per fetch run: accounts, attempt rows, pages, retried and bad pages, rejected accounts,
-- records of clean account-runs and attempts fetched more than a day after the run's stamp.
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
rows AS (
    SELECT run_stamp, count(*) AS attempt_rows,
           count(*) FILTER (WHERE fetched_at > CAST(strptime(run_stamp, '%Y%m%d%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 24 HOUR) AS late_attempts
    FROM api_pages GROUP BY run_stamp
),
per_run AS (
    SELECT v.run_stamp, count(*) AS pages, count(*) FILTER (WHERE v.attempts > 1) AS retried_pages,
           count(*) FILTER (WHERE v.verdict <> 'ok') AS bad_pages,
           coalesce(sum(v.records) FILTER (WHERE r.clean), 0) AS records
    FROM verdicts v JOIN runs r ON v.account = r.account AND v.run_stamp = r.run_stamp
    GROUP BY v.run_stamp
),
accts AS (
    SELECT run_stamp, count(*) AS accounts, count(*) FILTER (WHERE NOT clean) AS rejected_accounts
    FROM runs GROUP BY run_stamp
)
SELECT w.run_stamp, a.accounts, w.attempt_rows, p.pages, p.retried_pages, p.bad_pages, a.rejected_accounts,
       p.records, w.late_attempts
FROM rows w JOIN accts a ON w.run_stamp = a.run_stamp JOIN per_run p ON w.run_stamp = p.run_stamp
