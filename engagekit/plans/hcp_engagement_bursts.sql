-- Per HCP, runs of contacts of which none is more than 28 days after the one before.
WITH touch AS (
    SELECT 'email_open' AS touch_type, HCP_ID, CAST(event_date AS DATE) AS d FROM email_activity WHERE activity_status = 'Opened'
    UNION SELECT 'rep_call', HCP_ID, Date FROM calls WHERE Record_Type = 'Actual'
    UNION SELECT 'kol_event', HCP_ID, Event_Date FROM kol_events
),
begun AS (
    SELECT *, coalesce(d - lag(d) OVER (PARTITION BY HCP_ID ORDER BY d, touch_type) > 28, true) AS begins
    FROM touch WHERE HCP_ID IS NOT NULL AND d IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY HCP_ID ORDER BY d, touch_type ROWS UNBOUNDED PRECEDING) AS burst FROM begun
)
SELECT HCP_ID, min(d) AS burst_start, max(d) AS burst_end,
       count(*) FILTER (touch_type = 'email_open') AS email_opens,
       count(*) FILTER (touch_type = 'rep_call') AS rep_calls,
       count(*) FILTER (touch_type = 'kol_event') AS kol_events
FROM numbered GROUP BY HCP_ID, burst
