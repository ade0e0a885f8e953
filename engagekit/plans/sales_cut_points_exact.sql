-- Exact quintile cut points of 24-month own-brand totals.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores
SELECT percentile, cut_point FROM cut_rows
