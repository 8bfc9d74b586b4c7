-- The job call_retry_outcomes stated plainly for DuckDB; the tests compare the two.
WITH calls AS (
    SELECT DISTINCT sample_id, attempt, called_at, call_id, http_status,
           NOT (http_status IS NULL OR http_status = 429 OR http_status >= 500) AS is_final
    FROM model_calls
), runs AS (
    SELECT *, count(*) FILTER (is_final) OVER (
               PARTITION BY sample_id, attempt ORDER BY called_at, call_id) - is_final::INT AS run
    FROM calls
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id, attempt, run ORDER BY called_at, call_id) - 1 AS place
    FROM runs
)
SELECT sample_id, attempt,
       (row_number() OVER (PARTITION BY sample_id, attempt ORDER BY run, place // 4))::INT AS request_no,
       CASE WHEN bool_or(http_status = 200) THEN 'answered' WHEN bool_or(is_final) THEN 'refused'
            WHEN count(*) = 4 THEN 'exhausted' ELSE 'open' END AS outcome,
       count(*)::INT AS tries, min(called_at) AS started_at, max(called_at) AS ended_at,
       last(http_status ORDER BY place) AS last_status
FROM placed
GROUP BY sample_id, attempt, run, place // 4
