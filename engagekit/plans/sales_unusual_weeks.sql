-- Weeks whose own-brand sales lie more than three standard deviations from the HCP's 24-month mean.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include activity,
-- include roster,
cal AS (
    SELECT CAST(d AS DATE) AS Week_Start
    FROM (SELECT min(Week_Start) AS lo, max(Week_Start) AS hi FROM sales_weekly) b,
         unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY)) AS t(d)
),
weeks AS (
    SELECT a.HCP_ID, cal.Week_Start, round(coalesce(sum(s.Our_Brand_Sales), 0), 6) AS week_sales
    FROM canon a JOIN cal ON cal.Week_Start >= a.Join_Date
    LEFT JOIN sales_weekly s ON s.HCP_ID = a.HCP_ID AND s.Week_Start = cal.Week_Start
    WHERE a.Status = 'Active' GROUP BY ALL
)
SELECT w.HCP_ID, w.Week_Start, week_sales, Avg_Weekly_Our_Sales_24m AS usual_sales, Sales_Volatility_24m AS volatility,
       (week_sales - Avg_Weekly_Our_Sales_24m) / Sales_Volatility_24m AS deviations
FROM weeks w JOIN sales24 f ON f.HCP_ID = w.HCP_ID, win
WHERE w.Week_Start >= win.start_24m AND Sales_Volatility_24m > 0
  AND abs((week_sales - Avg_Weekly_Our_Sales_24m) / Sales_Volatility_24m) > 3
