-- Dense weekly sales per active HCP.
WITH
-- include roster,
cal AS (
    SELECT CAST(d AS DATE) AS Week_Start
    FROM (SELECT min(Week_Start) AS lo, max(Week_Start) AS hi FROM sales_weekly) b,
         unnest(CASE WHEN b.lo IS NULL THEN [] ELSE generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY) END) AS t(d)
)
SELECT a.HCP_ID, cal.Week_Start, a.Join_Date,
       coalesce(s.Our_Brand_Sales, 0.0) AS Our_Brand_Sales,
       coalesce(s.Competitor_Brand_Sales, 0.0) AS Competitor_Brand_Sales,
       s.Channel,
       coalesce(cal.Week_Start >= a.Join_Date, false) AS in_tenure
FROM (SELECT HCP_ID, Join_Date FROM canon WHERE Status = 'Active') a
CROSS JOIN cal
LEFT JOIN sales_weekly s ON s.HCP_ID = a.HCP_ID AND s.Week_Start = cal.Week_Start
