-- Per kind of contact and month: own-brand sales of the 28 days before and after the contact.
WITH touch AS (
    SELECT 'email_open' AS touch_type, HCP_ID, CAST(event_date AS DATE) AS d FROM email_activity WHERE activity_status = 'Opened'
    UNION SELECT 'rep_call', HCP_ID, Date FROM calls WHERE Record_Type = 'Actual'
    UNION SELECT 'kol_event', HCP_ID, Event_Date FROM kol_events
),
counted AS (
    SELECT * FROM touch
    WHERE HCP_ID IS NOT NULL AND d - 28 >= (SELECT min(Week_Start) FROM sales_weekly)
      AND d + 27 <= (SELECT max(Week_Start) FROM sales_weekly)
),
response AS (
    SELECT touch_type, t.HCP_ID, d,
           coalesce(sum(Our_Brand_Sales) FILTER (Week_Start < d), 0) AS before,
           coalesce(sum(Our_Brand_Sales) FILTER (Week_Start >= d), 0) AS after
    FROM counted t LEFT JOIN sales_weekly s ON s.HCP_ID = t.HCP_ID AND Week_Start BETWEEN d - 28 AND d + 27
    GROUP BY ALL
)
SELECT touch_type, CAST(date_trunc('month', d) AS DATE) AS touch_month, count(*) AS touches,
       count(DISTINCT HCP_ID) AS hcps, avg(before) AS avg_sales_before, avg(after) AS avg_sales_after,
       CASE WHEN avg(before) > 0 THEN avg(after) / avg(before) END AS response_ratio
FROM response
GROUP BY touch_type, touch_month
