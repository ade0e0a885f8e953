-- Per HCP: 24-month own-brand sales by sales channel.
WITH win AS (
    SELECT CAST(CASE WHEN s IS NULL THEN current_date ELSE greatest(s, coalesce(k, s)) END - INTERVAL 24 MONTH AS DATE) AS start_24m
    FROM (SELECT (SELECT max(Week_Start) FROM sales_weekly) AS s, (SELECT max(Event_Date) FROM kol_events) AS k)
)
SELECT HCP_ID,
       coalesce(sum(Our_Brand_Sales) FILTER (lower(Channel) = 'field'), 0.0) AS Field_Sales_24m,
       coalesce(sum(Our_Brand_Sales) FILTER (lower(Channel) = 'digital'), 0.0) AS Digital_Sales_24m,
       coalesce(sum(Our_Brand_Sales) FILTER (lower(Channel) = 'retail'), 0.0) AS Retail_Sales_24m,
       coalesce(sum(Our_Brand_Sales) FILTER (lower(Channel) = 'hospital pharmacy'), 0.0) AS Hospital_Pharmacy_Sales_24m,
       coalesce(sum(Our_Brand_Sales) FILTER (coalesce(lower(Channel), '') NOT IN ('field', 'digital', 'retail', 'hospital pharmacy')), 0.0) AS Other_Sales_24m
FROM sales_weekly, win
WHERE Week_Start >= start_24m
GROUP BY HCP_ID
