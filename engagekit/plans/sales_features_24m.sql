-- Per HCP: 24-month sales features.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity
SELECT * FROM sales24
