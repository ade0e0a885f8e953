-- The persona table with engagement over distinct email events.
WITH emails AS (SELECT DISTINCT HCP_ID, transaction_id, event_date, activity_status, campaign_id FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores,
-- include rules
SELECT HCP_ID, Name, Specialty, Status, Join_Date, Total_Our_Sales_24m, Sales_Score, Email_Engagement_Score, Call_Attainment_Score, KOL_Count_24m, KOL_Score, tenure_days, persona FROM personas
