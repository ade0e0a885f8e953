-- Per active HCP: weeks in tenure, weeks with sales, gaps.
WITH
-- include roster,
cal AS (
    SELECT CAST(d AS DATE) AS Week_Start
    FROM (SELECT min(Week_Start) AS lo, max(Week_Start) AS hi FROM sales_weekly) b,
         unnest(CASE WHEN b.lo IS NULL THEN [] ELSE generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY) END) AS t(d)
),
a AS (SELECT HCP_ID, Join_Date FROM canon WHERE Status = 'Active'),
t AS (
    SELECT a.HCP_ID,
           count(cal.Week_Start) AS weeks_in_tenure,
           count(cal.Week_Start) FILTER (WHERE EXISTS (
               SELECT 1 FROM sales_weekly s WHERE s.HCP_ID = a.HCP_ID AND s.Week_Start = cal.Week_Start)) AS weeks_with_sales
    FROM a LEFT JOIN cal ON cal.Week_Start >= a.Join_Date
    GROUP BY a.HCP_ID
)
SELECT HCP_ID, weeks_in_tenure, weeks_with_sales, weeks_in_tenure - weeks_with_sales AS gap_weeks FROM t
