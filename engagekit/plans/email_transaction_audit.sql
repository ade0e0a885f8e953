-- Per email transaction: statuses, first/last event, count, anomaly flag.
WITH d AS (SELECT DISTINCT HCP_ID, transaction_id, event_date, activity_status, campaign_id FROM email_activity),
t AS (
    SELECT HCP_ID, transaction_id,
           list_sort(coalesce(list(DISTINCT activity_status) FILTER (WHERE activity_status IS NOT NULL), [])) AS statuses,
           min(event_date) AS first_event, max(event_date) AS last_event, count(*) AS events_count
    FROM d GROUP BY HCP_ID, transaction_id
)
SELECT *, list_contains(statuses, 'Opened') AND NOT list_contains(statuses, 'Delivered') AS opened_but_not_delivered
FROM t
