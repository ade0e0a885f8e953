-- Per roster HCP: 12-month call attainment score.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores
SELECT HCP_ID, Planned_Calls_12m, Actual_Calls_12m, Call_Attainment_Score FROM scores
