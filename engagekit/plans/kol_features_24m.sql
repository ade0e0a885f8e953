-- Per HCP: 24-month KOL attendances and latest event.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity
SELECT HCP_ID, KOL_Count_24m, Last_KOL_Event_Date FROM kol24
