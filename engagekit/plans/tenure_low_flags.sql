-- Per roster HCP: tenure days and low-signal count.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores,
-- include rules
SELECT HCP_ID, tenure_days, low_flags_sum FROM personas
