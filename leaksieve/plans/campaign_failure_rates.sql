-- The job campaign_failure_rates stated plainly for DuckDB; the tests compare the two.
WITH counted AS (
    SELECT c.campaign_id, c.customer_id, c.campaign_name,
           count(e.campaign_id) AS n_events, count(*) FILTER (e.status = 'failure') AS failures
    FROM ad_campaigns c
    LEFT JOIN ad_events e ON e.campaign_id = c.campaign_id
    WHERE c.customer_id IN (SELECT customer_id FROM ad_customers)
    GROUP BY ALL
)
SELECT *, failures / nullif(n_events, 0) AS failure_rate, failures / sum(failures) OVER owner AS customer_share
FROM counted
WINDOW owner AS (PARTITION BY customer_id)
QUALIFY sum(failures) OVER owner > 3
