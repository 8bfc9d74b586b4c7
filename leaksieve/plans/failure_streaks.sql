-- The job failure_streaks stated plainly for DuckDB; the tests compare the two.
WITH dated AS (
    SELECT campaign_id, status = 'failure' AS failed,
           CASE WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND dt >= '0001'
                THEN try_cast(dt AS TIMESTAMP) END AS event_at
    FROM ad_events
    WHERE campaign_id IS NOT NULL AND status IN ('failure', 'success')
), followed AS (
    SELECT *, min(event_at) FILTER (NOT failed) OVER (
               PARTITION BY campaign_id ORDER BY event_at DESC, failed DESC) AS recovered_at
    FROM dated
    WHERE event_at IS NOT NULL
)
SELECT campaign_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS failures, recovered_at
FROM followed
WHERE failed
GROUP BY campaign_id, recovered_at
HAVING count(*) > 3
