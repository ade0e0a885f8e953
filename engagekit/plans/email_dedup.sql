-- Distinct email events.
SELECT DISTINCT HCP_ID, transaction_id, event_date, activity_status, campaign_id FROM email_activity
