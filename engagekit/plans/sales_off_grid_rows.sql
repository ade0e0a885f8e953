-- Sales rows off the weekly grid.
SELECT s.HCP_ID, s.Week_Start, s.Our_Brand_Sales, s.Competitor_Brand_Sales, s.Channel,
       CAST(datediff('day', b.lo, s.Week_Start) % 7 AS INTEGER) AS days_off
FROM sales_weekly s, (SELECT min(Week_Start) AS lo FROM sales_weekly) b
WHERE s.Week_Start IS NOT NULL AND datediff('day', b.lo, s.Week_Start) % 7 <> 0
