-- Per roster HCP: the full feature table.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores
SELECT * FROM features
