-- Features, cut points and scores of every HCP on the roster.
features AS (
    SELECT c.HCP_ID, c.Name, c.Specialty, c.Join_Date, c.Status,
           coalesce(s.Total_Our_Sales_24m, 0.0) AS Total_Our_Sales_24m,
           coalesce(s.Total_Competitor_Sales_24m, 0.0) AS Total_Competitor_Sales_24m,
           coalesce(s.Avg_Weekly_Our_Sales_24m, 0.0) AS Avg_Weekly_Our_Sales_24m,
           coalesce(s.Sales_Volatility_24m, 0.0) AS Sales_Volatility_24m,
           s.Last_Sale_Date,
           coalesce(e.Email_Engagement_Score, 0.0) AS Email_Engagement_Score,
           o.Last_Email_Open,
           coalesce(k.KOL_Count_24m, 0) AS KOL_Count_24m,
           k.Last_KOL_Event_Date,
           coalesce(v.Actual_Calls_12m, 0.0) AS Actual_Calls_12m,
           coalesce(v.Planned_Calls_12m, 0.0) AS Planned_Calls_12m,
           coalesce(v.Call_Coverage_12m, 0.0) AS Call_Coverage_12m
    FROM canon c
    LEFT JOIN sales24 s ON s.HCP_ID = c.HCP_ID
    LEFT JOIN engage e ON e.HCP_ID = c.HCP_ID
    LEFT JOIN last_open o ON o.HCP_ID = c.HCP_ID
    LEFT JOIN kol24 k ON k.HCP_ID = c.HCP_ID
    LEFT JOIN coverage v ON v.HCP_ID = c.HCP_ID
),
probs AS (
    SELECT * FROM (VALUES (0.2::DECIMAL(4,2)), (0.4::DECIMAL(4,2)), (0.6::DECIMAL(4,2)), (0.8::DECIMAL(4,2))) AS t(p)
),
ranked AS (
    SELECT Total_Our_Sales_24m AS total,
           row_number() OVER (ORDER BY Total_Our_Sales_24m) AS pos,
           count(*) OVER () AS n
    FROM features
),
cut_rows AS (
    SELECT CAST(pr.p AS DOUBLE) AS percentile, coalesce(max(r.total), 0.0) AS cut_point
    FROM probs pr LEFT JOIN ranked r ON r.pos = greatest(CAST(ceil(pr.p * r.n) AS BIGINT), 1)
    GROUP BY pr.p
),
cuts AS (
    SELECT max(cut_point) FILTER (WHERE percentile = 0.2) AS c1,
           max(cut_point) FILTER (WHERE percentile = 0.4) AS c2,
           max(cut_point) FILTER (WHERE percentile = 0.6) AS c3,
           max(cut_point) FILTER (WHERE percentile = 0.8) AS c4
    FROM cut_rows
),
scores AS (
    SELECT f.*,
           CASE WHEN f.Total_Our_Sales_24m < cuts.c1 THEN 20 WHEN f.Total_Our_Sales_24m < cuts.c2 THEN 40
                WHEN f.Total_Our_Sales_24m < cuts.c3 THEN 60 WHEN f.Total_Our_Sales_24m < cuts.c4 THEN 80
                ELSE 100 END::INTEGER AS Sales_Score,
           CASE f.KOL_Count_24m WHEN 0 THEN 0 WHEN 1 THEN 40 WHEN 2 THEN 60 WHEN 3 THEN 80 ELSE 100 END::INTEGER AS KOL_Score,
           CASE WHEN f.Planned_Calls_12m = 0 AND f.Actual_Calls_12m = 0 THEN 0.0
                WHEN f.Planned_Calls_12m = 0 AND f.Actual_Calls_12m > 0 THEN 100.0
                WHEN f.Planned_Calls_12m = 0 THEN NULL
                ELSE (CAST(100 AS DOUBLE) * f.Actual_Calls_12m) / f.Planned_Calls_12m END::DOUBLE AS Call_Attainment_Score,
           CAST(datediff('day', f.Join_Date, win.as_of_date) AS INTEGER) AS tenure_days
    FROM features f, cuts, win
)
