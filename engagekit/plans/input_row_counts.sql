-- Row counts of the inputs and two derived stages.
SELECT 'hcp_demographics' AS table_name, count(*) AS row_count FROM hcp_demographics
UNION ALL SELECT 'sales_weekly', count(*) FROM sales_weekly
UNION ALL SELECT 'email_activity', count(*) FROM email_activity
UNION ALL SELECT 'calls', count(*) FROM calls
UNION ALL SELECT 'kol_events', count(*) FROM kol_events
UNION ALL SELECT 'email_activity_dedup', count(*) FROM (SELECT DISTINCT HCP_ID, transaction_id, event_date, activity_status, campaign_id FROM email_activity)
UNION ALL SELECT 'roster_canonical', count(*) FROM (SELECT DISTINCT HCP_ID FROM hcp_demographics)
