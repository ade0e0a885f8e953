-- Totals per HCP over the trailing windows; emails are the events to count.
sales24 AS (
    SELECT HCP_ID,
           sum(Our_Brand_Sales) AS Total_Our_Sales_24m,
           sum(Competitor_Brand_Sales) AS Total_Competitor_Sales_24m,
           avg(Our_Brand_Sales) AS Avg_Weekly_Our_Sales_24m,
           stddev_samp(Our_Brand_Sales) AS Sales_Volatility_24m,
           max(Week_Start) AS Last_Sale_Date
    FROM sales_weekly, win
    WHERE Week_Start IS NOT NULL AND Week_Start >= win.start_24m
    GROUP BY HCP_ID
),
counts24 AS (
    SELECT HCP_ID,
           count(*) FILTER (WHERE activity_status = 'Sent') AS Sent,
           count(*) FILTER (WHERE activity_status = 'Delivered') AS Delivered,
           count(*) FILTER (WHERE activity_status = 'Opened') AS Opened
    FROM emails, win
    WHERE event_date IS NOT NULL AND event_date >= timezone('UTC', CAST(win.start_24m AS TIMESTAMP))
    GROUP BY HCP_ID
),
engage AS (
    SELECT HCP_ID, Sent, Delivered, Opened,
           CASE WHEN Delivered = 0 AND Opened = 0 THEN 0.0
                WHEN Delivered = 0 THEN 100.0
                ELSE (CAST(100 AS DOUBLE) * Opened) / Delivered END::DOUBLE AS Email_Engagement_Score
    FROM counts24
),
last_open AS (
    SELECT HCP_ID, max(event_date) AS Last_Email_Open
    FROM email_activity WHERE activity_status = 'Opened' GROUP BY HCP_ID
),
kol24 AS (
    SELECT HCP_ID, count(*) AS KOL_Count_24m, max(Event_Date) AS Last_KOL_Event_Date
    FROM kol_events, win
    WHERE Event_Date IS NOT NULL AND Event_Date >= win.start_24m
    GROUP BY HCP_ID
),
calls12 AS (
    SELECT HCP_ID,
           coalesce(sum(CASE WHEN Record_Type = 'Planned' THEN coalesce(CAST(Planned_Calls AS DOUBLE), 0.0) END), 0.0) AS Planned_Calls_12m,
           coalesce(sum(CASE WHEN Record_Type = 'Actual' THEN coalesce(CAST(Actual_Calls AS DOUBLE), 0.0) END), 0.0) AS Actual_Calls_12m
    FROM calls, win
    WHERE Record_Type IN ('Planned', 'Actual') AND Date IS NOT NULL AND Date >= win.start_12m
    GROUP BY HCP_ID, CASE WHEN HCP_ID IS NULL THEN Record_Type END
),
coverage AS (
    SELECT HCP_ID, Planned_Calls_12m, Actual_Calls_12m,
           CASE WHEN Planned_Calls_12m = 0 THEN CASE WHEN Actual_Calls_12m > 0 THEN 1.0 ELSE 0.0 END
                ELSE Actual_Calls_12m / Planned_Calls_12m END::DOUBLE AS Call_Coverage_12m
    FROM calls12
)
