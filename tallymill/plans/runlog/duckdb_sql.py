"""DuckDB SQL equivalents of the run log queries."""

PARSED_LINES = r"""
WITH fields AS (
    SELECT line_id, dataset_id,
           list_transform(string_split(log_line, ','), lambda field: trim(field, ' ')) AS f,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '\d{4}-[A-Za-z]+(-\d\d){4}')
                THEN try_strptime(f[1], '%Y-%B-%d-%H-%M-%S') END AS logged_at
    FROM run_log
)
SELECT line_id, dataset_id, logged_at,
       CASE WHEN logged_at IS NOT NULL THEN f[2] END AS status,
       CASE WHEN logged_at IS NOT NULL THEN f[3] END AS task,
       CASE WHEN len(f) <> 3 THEN 'field_count' WHEN logged_at IS NULL THEN 'bad_time' END
           AS problem
FROM fields"""

LOAD_STATUS = f"""
SELECT dataset_id, count(*) FILTER (is_load) AS loads, count(problem) AS bad_lines,
       max(line_id) FILTER (is_load) AS load_line_id,
       arg_max(logged_at, line_id) FILTER (is_load) AS loaded_at
FROM (SELECT *, status = 'Finished' AND task = 'do_Load' AS is_load FROM ({PARSED_LINES}))
GROUP BY 1"""

FRESHNESS = f"""
SELECT dataset_id, loaded_at,
       date_diff('month', loaded_at, TIMESTAMP '2025-01-15')::INT AS age_months,
       coalesce(loaded_at >= TIMESTAMP '2024-08-01', false) AS is_fresh,
       CASE WHEN month(loaded_at) <= 4 THEN (year(loaded_at) - 1) || '-2'
            WHEN month(loaded_at) <= 10 THEN year(loaded_at) || '-1'
            ELSE year(loaded_at) || '-2' END AS release_period
FROM ({LOAD_STATUS})"""

RESTART_POINTS = f"""
WITH lines AS (
    SELECT *, max(line_id) FILTER (status = 'Started' AND task = 'do_Extract')
                  OVER (PARTITION BY dataset_id) AS run_line_id
    FROM ({PARSED_LINES})
),
runs AS (
    SELECT dataset_id, run_line_id,
           max(logged_at) FILTER (line_id = run_line_id) AS run_started_at,
           coalesce(list(task) FILTER (status = 'Finished' AND line_id > run_line_id), []) AS done
    FROM lines GROUP BY 1, 2
)
SELECT dataset_id, run_line_id, run_started_at,
       list_filter(['do_Extract', 'do_Transform', 'do_Load'],
                   lambda step: NOT list_contains(done, step))[1] AS resume_task
FROM runs"""

STEP_DURATIONS = f"""
SELECT line_id, dataset_id, task, logged_at AS started_at,
       CASE WHEN lead(status) OVER w = 'Finished' THEN lead(logged_at) OVER w END AS finished_at,
       date_diff('second', logged_at, finished_at) AS duration_seconds
FROM ({PARSED_LINES})
WHERE status IN ('Started', 'Finished') AND task IN ('do_Extract', 'do_Transform', 'do_Load')
WINDOW w AS (PARTITION BY dataset_id, task ORDER BY line_id)
QUALIFY status = 'Started'"""
