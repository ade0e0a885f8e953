-- Planned versus actual calls per HCP and quarter.
WITH q AS (
    SELECT HCP_ID, Quarter,
           coalesce(sum(CASE WHEN Record_Type = 'Planned' THEN coalesce(CAST(Planned_Calls AS DOUBLE), 0.0) END), 0.0) AS Planned_Calls_Quarter,
           coalesce(sum(CASE WHEN Record_Type = 'Actual' THEN coalesce(CAST(Actual_Calls AS DOUBLE), 0.0) END), 0.0) AS Actual_Calls_Quarter
    FROM calls
    WHERE Record_Type IN ('Planned', 'Actual')
    GROUP BY HCP_ID, Quarter, CASE WHEN HCP_ID IS NULL OR Quarter IS NULL THEN Record_Type END
)
SELECT HCP_ID, Quarter, Planned_Calls_Quarter, Actual_Calls_Quarter,
       CASE WHEN Planned_Calls_Quarter = 0 THEN CASE WHEN Actual_Calls_Quarter > 0 THEN 100.0 ELSE 0.0 END
            ELSE (CAST(100 AS DOUBLE) * Actual_Calls_Quarter) / Planned_Calls_Quarter END::DOUBLE AS call_attainment_pct,
       Actual_Calls_Quarter < CAST(0.7 AS DOUBLE) * Planned_Calls_Quarter AS flag_below_70pct
FROM q
