-- The job ad_event_reconciliation stated plainly for DuckDB; the tests compare the two.
WITH classed AS (
    SELECT e.campaign_id,
           CASE WHEN e.campaign_id IS NULL THEN 'no_campaign'
                WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
                WHEN c.customer_id IS NULL THEN 'no_customer'
                WHEN u.customer_id IS NULL THEN 'unknown_customer' ELSE 'linked' END AS link,
           CASE WHEN status = 'failure' THEN 'failure'
                WHEN regexp_full_match(status, ' *[Ff][Aa][Ii][Ll][Uu][Rr][Ee] *') THEN 'failure_variant'
                WHEN status IS NULL OR status = '' THEN 'missing' ELSE 'other' END AS status_class,
           CASE WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND dt >= '0001'
                THEN try_cast(dt AS TIMESTAMP) END AS event_at
    FROM ad_events e
    LEFT JOIN ad_campaigns c ON c.campaign_id = e.campaign_id
    LEFT JOIN ad_customers u ON u.customer_id = c.customer_id
)
SELECT link, status_class, count(*) AS n_events, count(DISTINCT campaign_id) AS campaigns,
       count(*) - count(event_at) AS bad_dt
FROM classed
GROUP BY ALL
