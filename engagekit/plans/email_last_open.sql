-- Per HCP: latest email open over all history.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity
SELECT HCP_ID, Last_Email_Open FROM last_open
