-- Per HCP: 24-month funnel counts and engagement score.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity
SELECT HCP_ID, Sent, Delivered, Opened, Email_Engagement_Score FROM engage
