-- The persona table as of 2024-06-30, activity after that day excluded, exact cut points.
WITH dates AS (
    SELECT d AS as_of_date,
           CAST(d - INTERVAL 24 MONTH AS DATE) AS start_24m,
           CAST(d - INTERVAL 12 MONTH AS DATE) AS start_12m
    FROM (VALUES (DATE '2024-06-30')) AS t(d)
),
-- include roster,
-- include history,
-- include rules
SELECT HCP_ID, Name, Specialty, Status, Join_Date, Total_Our_Sales_24m, Sales_Score, Email_Engagement_Score, Call_Attainment_Score, KOL_Count_24m, KOL_Score, tenure_days, persona FROM personas
