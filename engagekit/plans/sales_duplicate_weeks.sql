-- HCP-weeks holding several sales rows.
SELECT HCP_ID, Week_Start, count(*) AS row_count,
       count(DISTINCT (HCP_ID, Week_Start, Our_Brand_Sales, Competitor_Brand_Sales, Channel)) AS distinct_rows,
       sum(Our_Brand_Sales) AS Our_Brand_Sales_total
FROM sales_weekly
GROUP BY HCP_ID, Week_Start
HAVING count(*) >= 2
