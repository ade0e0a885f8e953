-- Features, cut points and scores of every HCP as of each of the dates.
sales24 AS (
    SELECT w.as_of_date, s.HCP_ID, sum(s.Our_Brand_Sales) AS Total_Our_Sales_24m
    FROM sales_weekly s JOIN dates w ON s.Week_Start >= w.start_24m AND s.Week_Start <= w.as_of_date
    GROUP BY 1, 2
),
counts24 AS (
    SELECT w.as_of_date, e.HCP_ID,
           count(*) FILTER (WHERE e.activity_status = 'Delivered') AS Delivered,
           count(*) FILTER (WHERE e.activity_status = 'Opened') AS Opened
    FROM email_activity e JOIN dates w
      ON e.event_date >= timezone('UTC', CAST(w.start_24m AS TIMESTAMP))
     AND e.event_date < timezone('UTC', CAST(w.as_of_date + INTERVAL 1 DAY AS TIMESTAMP))
    GROUP BY 1, 2
),
kol24 AS (
    SELECT w.as_of_date, k.HCP_ID, count(*) AS KOL_Count_24m
    FROM kol_events k JOIN dates w ON k.Event_Date >= w.start_24m AND k.Event_Date <= w.as_of_date
    GROUP BY 1, 2
),
calls12 AS (
    SELECT w.as_of_date, c.HCP_ID,
           coalesce(sum(CASE WHEN c.Record_Type = 'Planned' THEN coalesce(CAST(c.Planned_Calls AS DOUBLE), 0.0) END), 0.0) AS Planned_Calls_12m,
           coalesce(sum(CASE WHEN c.Record_Type = 'Actual' THEN coalesce(CAST(c.Actual_Calls AS DOUBLE), 0.0) END), 0.0) AS Actual_Calls_12m
    FROM calls c JOIN dates w ON c.Date >= w.start_12m AND c.Date <= w.as_of_date
    WHERE c.Record_Type IN ('Planned', 'Actual')
    GROUP BY 1, 2
),
features AS (
    SELECT w.as_of_date, c.HCP_ID, c.Name, c.Specialty, c.Status, c.Join_Date,
           coalesce(s.Total_Our_Sales_24m, 0.0) AS Total_Our_Sales_24m,
           CASE WHEN coalesce(e.Delivered, 0) = 0 THEN CASE WHEN coalesce(e.Opened, 0) > 0 THEN 100.0 ELSE 0.0 END
                ELSE (CAST(100 AS DOUBLE) * e.Opened) / e.Delivered END::DOUBLE AS Email_Engagement_Score,
           coalesce(k.KOL_Count_24m, 0) AS KOL_Count_24m,
           coalesce(v.Planned_Calls_12m, 0.0) AS Planned_Calls_12m,
           coalesce(v.Actual_Calls_12m, 0.0) AS Actual_Calls_12m
    FROM canon c CROSS JOIN dates w
    LEFT JOIN sales24 s ON s.HCP_ID = c.HCP_ID AND s.as_of_date = w.as_of_date
    LEFT JOIN counts24 e ON e.HCP_ID = c.HCP_ID AND e.as_of_date = w.as_of_date
    LEFT JOIN kol24 k ON k.HCP_ID = c.HCP_ID AND k.as_of_date = w.as_of_date
    LEFT JOIN calls12 v ON v.HCP_ID = c.HCP_ID AND v.as_of_date = w.as_of_date
),
ranked AS (
    SELECT as_of_date, Total_Our_Sales_24m AS total,
           row_number() OVER (PARTITION BY as_of_date ORDER BY Total_Our_Sales_24m) AS pos,
           count(*) OVER (PARTITION BY as_of_date) AS n
    FROM features
),
probs AS (
    SELECT * FROM (VALUES (1, 0.2::DECIMAL(4,2)), (2, 0.4::DECIMAL(4,2)), (3, 0.6::DECIMAL(4,2)), (4, 0.8::DECIMAL(4,2))) AS t(i, p)
),
cuts AS (
    SELECT r.as_of_date,
           max(r.total) FILTER (WHERE pr.i = 1) AS c1, max(r.total) FILTER (WHERE pr.i = 2) AS c2,
           max(r.total) FILTER (WHERE pr.i = 3) AS c3, max(r.total) FILTER (WHERE pr.i = 4) AS c4
    FROM ranked r JOIN probs pr ON r.pos = greatest(CAST(ceil(pr.p * r.n) AS BIGINT), 1)
    GROUP BY r.as_of_date
),
scores AS (
    SELECT f.*,
           CASE WHEN f.Total_Our_Sales_24m < coalesce(cuts.c1, 0.0) THEN 20 WHEN f.Total_Our_Sales_24m < coalesce(cuts.c2, 0.0) THEN 40
                WHEN f.Total_Our_Sales_24m < coalesce(cuts.c3, 0.0) THEN 60 WHEN f.Total_Our_Sales_24m < coalesce(cuts.c4, 0.0) THEN 80
                ELSE 100 END::INTEGER AS Sales_Score,
           CASE f.KOL_Count_24m WHEN 0 THEN 0 WHEN 1 THEN 40 WHEN 2 THEN 60 WHEN 3 THEN 80 ELSE 100 END::INTEGER AS KOL_Score,
           CASE WHEN f.Planned_Calls_12m = 0 AND f.Actual_Calls_12m = 0 THEN 0.0
                WHEN f.Planned_Calls_12m = 0 AND f.Actual_Calls_12m > 0 THEN 100.0
                WHEN f.Planned_Calls_12m = 0 THEN NULL
                ELSE (CAST(100 AS DOUBLE) * f.Actual_Calls_12m) / f.Planned_Calls_12m END::DOUBLE AS Call_Attainment_Score,
           CAST(datediff('day', f.Join_Date, f.as_of_date) AS INTEGER) AS tenure_days
    FROM features f LEFT JOIN cuts ON cuts.as_of_date = f.as_of_date
)
