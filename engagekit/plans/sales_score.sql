-- Per roster HCP: 24-month total and quintile score.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores
SELECT HCP_ID, Total_Our_Sales_24m, Sales_Score FROM scores
