"""DuckDB reference queries that compute the expected output of the ``run_reports`` jobs."""

_ENTRIES = """
runs AS (
    SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS has_results,
           json_extract(document, '$.results[*]') AS items
    FROM (SELECT *, if(json_valid(results_json), results_json, NULL) AS document FROM run_results)
), entries AS (
    SELECT * EXCLUDE (item), item ->> 'unique_id' AS unique_id, item ->> 'status' AS status,
           item ->> 'message' AS message, item ->> 'severity' AS severity,
           item ->> 'compiled_code' AS compiled_code,
           try_cast(item ->> 'execution_time' AS DOUBLE) AS execution_time
    FROM (
        SELECT run_id, model_name, started_at, unnest(items) AS item,
               generate_subscripts(items, 1)::INT AS entry_no
        FROM runs
    )
)
"""

CHECK_RESULTS = f"""
WITH {_ENTRIES}
SELECT run_id, entry_no, unique_id AS test_unique_id, split_part(unique_id, '.', 3) AS check_name,
       status IS NOT DISTINCT FROM 'pass' AS passed, coalesce(message, '') AS message,
       coalesce(severity, 'ERROR') AS severity, nullif(compiled_code, '') AS test_sql
FROM entries WHERE unique_id LIKE 'test.%.%'
"""

RUN_SUMMARIES = f"""
WITH {_ENTRIES}
SELECT r.run_id, r.model_name, command, has_results,
       if(has_results, count(entry_no), NULL)::INT AS test_count,
       if(has_results, count(*) FILTER (status = 'pass'), NULL)::INT AS tests_passed
FROM runs r LEFT JOIN entries e ON r.run_id = e.run_id AND unique_id LIKE 'test.%'
GROUP BY r.run_id, r.model_name, command, has_results
"""

FAILURE_MESSAGES = f"""
WITH {_ENTRIES}, pieces AS (
    SELECT run_id, 0 AS entry_no, 'exception: ' || runner_error AS piece FROM runs
    UNION ALL
    SELECT run_id, entry_no, concat('[', status, '] ', unique_id, ': ', message)
    FROM entries WHERE status IS NULL OR status NOT IN ('success', 'pass')
)
SELECT run_id, count(piece)::INT AS piece_count,
       command || ' failed for model ' || model_name || ': '
           || coalesce(string_agg(piece, '; ' ORDER BY entry_no), 'no detail') AS error_message
FROM runs JOIN pieces USING (run_id) WHERE NOT succeeded
GROUP BY run_id, command, model_name
"""

FAILURE_STREAKS = f"""
WITH {_ENTRIES}, outcomes AS (
    SELECT model_name, split_part(unique_id, '.', 3) AS check_name, started_at, run_id,
           bool_and(status IS NOT DISTINCT FROM 'pass') AS passed
    FROM entries WHERE unique_id LIKE 'test.%.%' AND status IS DISTINCT FROM 'skipped'
    GROUP BY ALL
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY model_name, check_name ORDER BY started_at, run_id) AS n
    FROM outcomes
), streaks AS (
    SELECT *,
           n - max(if(passed, n, 0)) OVER (PARTITION BY model_name, check_name ORDER BY n) AS streak
    FROM numbered
)
SELECT model_name, check_name, count(*) AS runs, count(*) FILTER (NOT passed) AS failed_runs,
       max(streak) AS longest_streak, arg_max(streak, n) AS current_streak
FROM streaks GROUP BY model_name, check_name
"""

SLOW_RUNS = f"""
WITH {_ENTRIES}, timed AS (
    SELECT run_id, model_name, started_at, min_by(execution_time, entry_no) AS seconds FROM entries
    WHERE starts_with(unique_id, 'model.') AND status = 'success' AND execution_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       quantile_disc(seconds, 0.5) OVER (
           PARTITION BY model_name ORDER BY started_at, run_id
           ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
       ) AS usual_seconds,
       coalesce(seconds > 3 * usual_seconds, false) AS is_slow
FROM timed
"""
