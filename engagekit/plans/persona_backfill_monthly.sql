-- Persona rows as of every month end from 2024-01 to 2024-06.
WITH dates AS (
    SELECT d AS as_of_date,
           CAST(d - INTERVAL 24 MONTH AS DATE) AS start_24m,
           CAST(d - INTERVAL 12 MONTH AS DATE) AS start_12m
    FROM (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31'), (DATE '2024-04-30'), (DATE '2024-05-31'), (DATE '2024-06-30')) AS t(d)
),
-- include roster,
-- include history,
-- include rules
SELECT as_of_date, HCP_ID, Name, Specialty, Status, Join_Date, Total_Our_Sales_24m, Sales_Score, Email_Engagement_Score, Call_Attainment_Score, KOL_Count_24m, KOL_Score, tenure_days, persona FROM personas
