-- Per HCP: 24-month engagement over distinct email events.
WITH emails AS (SELECT DISTINCT HCP_ID, transaction_id, event_date, activity_status, campaign_id FROM email_activity),
-- include windows,
-- include activity
SELECT HCP_ID, Sent, Delivered, Opened, Email_Engagement_Score FROM engage
