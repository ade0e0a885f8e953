-- The persona table with Low Engagement Stable before At Risk.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores,
-- include rules
SELECT HCP_ID, Name, Specialty, Status, Join_Date, Total_Our_Sales_24m, Sales_Score, Email_Engagement_Score, Call_Attainment_Score, KOL_Count_24m, KOL_Score, tenure_days,
       CASE WHEN persona = 'At Risk' AND Sales_Score <= 40 AND Email_Engagement_Score <= 20
                 AND Call_Attainment_Score <= 30 AND KOL_Score <= 20 THEN 'Low Engagement Stable'
            ELSE persona END AS persona
FROM personas
