-- Weekly calendar across all sales data.
SELECT CAST(d AS DATE) AS Week_Start
FROM (SELECT min(Week_Start) AS lo, max(Week_Start) AS hi FROM sales_weekly) b,
     unnest(CASE WHEN b.lo IS NULL THEN [] ELSE generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY) END) AS t(d)
