-- Per HCP: raw funnel counts over 24 months.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity
SELECT HCP_ID, Sent, Delivered, Opened FROM counts24
