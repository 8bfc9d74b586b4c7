-- The job token_usage stated plainly for DuckDB; the tests compare the two.
WITH daily AS (
    SELECT model, called_at::DATE AS call_day, count(*) AS calls,
           count(*) FILTER (http_status = 200) AS answered,
           count(*) FILTER (http_status = 429) AS rate_limited,
           coalesce(sum(total_tokens) FILTER (http_status = 200), 0)::BIGINT AS tokens,
           coalesce(sum(total_tokens) FILTER (http_status = 200 AND attempt = 2), 0)::BIGINT AS repair_tokens
    FROM (SELECT DISTINCT * FROM model_calls)
    GROUP BY ALL
)
SELECT *, (sum(tokens) OVER (PARTITION BY model ORDER BY call_day))::BIGINT AS running_tokens
FROM daily
