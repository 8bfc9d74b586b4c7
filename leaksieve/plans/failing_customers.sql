-- The job failing_customers stated plainly for DuckDB; the tests compare the two.
SELECT row_number() OVER (ORDER BY failures DESC, customer NULLS FIRST) AS pos, customer, failures
FROM (
    SELECT first_name || ' ' || last_name AS customer, count(*) FILTER (status = 'failure') AS failures
    FROM ad_events
    JOIN ad_campaigns USING (campaign_id)
    JOIN ad_customers USING (customer_id)
    GROUP BY customer_id, first_name, last_name
)
WHERE failures > 3
