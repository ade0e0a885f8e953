-- Per HCP: 12-month planned and actual calls and coverage.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity
SELECT HCP_ID, Planned_Calls_12m, Actual_Calls_12m, Call_Coverage_12m FROM coverage
