-- The as-of date and the starts of the trailing windows.
win AS (
    SELECT as_of_date,
           CAST(as_of_date - INTERVAL 24 MONTH AS DATE) AS start_24m,
           CAST(as_of_date - INTERVAL 12 MONTH AS DATE) AS start_12m
    FROM (
        SELECT CASE WHEN s IS NULL THEN current_date ELSE greatest(s, coalesce(k, s)) END AS as_of_date
        FROM (SELECT (SELECT max(Week_Start) FROM sales_weekly) AS s,
                     (SELECT max(Event_Date) FROM kol_events) AS k)
    )
)
