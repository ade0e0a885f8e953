-- Low-engagement signals and the first persona rule that fits.
flagged AS (
    SELECT *,
           (CASE WHEN Sales_Score <= 40 THEN 1 ELSE 0 END
            + CASE WHEN Email_Engagement_Score <= 30 THEN 1 ELSE 0 END
            + CASE WHEN Call_Attainment_Score <= 40 THEN 1 ELSE 0 END
            + CASE WHEN KOL_Score = 0 THEN 1 ELSE 0 END)::INTEGER AS low_flags_sum
    FROM scores
),
personas AS (
    SELECT *,
           CASE WHEN tenure_days < 180 THEN 'Unknown'
                WHEN Sales_Score >= 80 AND Email_Engagement_Score >= 60 AND Call_Attainment_Score >= 80 AND KOL_Score >= 60 THEN 'High Performer'
                WHEN Sales_Score BETWEEN 50 AND 79 AND Email_Engagement_Score BETWEEN 40 AND 79
                     AND Call_Attainment_Score BETWEEN 50 AND 79 AND KOL_Score BETWEEN 20 AND 79 THEN 'Growth Potential'
                WHEN low_flags_sum >= 2 THEN 'At Risk'
                WHEN Sales_Score <= 40 AND Email_Engagement_Score <= 20 AND Call_Attainment_Score <= 30 AND KOL_Score <= 20 THEN 'Low Engagement Stable'
                ELSE 'Unknown' END AS persona
    FROM flagged
)
