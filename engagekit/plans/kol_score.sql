-- Per roster HCP: KOL count and score.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores
SELECT HCP_ID, KOL_Count_24m, KOL_Score FROM scores
