-- The job failing_customers_rolling stated plainly for DuckDB; the tests compare the two.
WITH dated AS (
    SELECT customer_id, campaign_id, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_later,
           CASE WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND dt >= '0001'
                THEN try_cast(dt AS TIMESTAMP) END AS event_at
    FROM ad_events
    JOIN ad_campaigns USING (campaign_id)
    JOIN ad_customers USING (customer_id)
    WHERE status = 'failure'
)
SELECT customer_id, event_at::DATE + days_later AS window_end,
       count(*) AS failures, count(DISTINCT campaign_id) AS campaigns
FROM dated
WHERE event_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 3
