-- Per KOL event: rows, distinct and roster-known HCPs, date range.
WITH roster AS (SELECT DISTINCT HCP_ID FROM hcp_demographics)
SELECT k.Event_ID,
       count(*) AS attendance_rows,
       count(DISTINCT k.HCP_ID) AS distinct_hcps,
       count(DISTINCT r.HCP_ID) AS roster_hcps,
       min(k.Event_Date) AS first_event_date,
       max(k.Event_Date) AS last_event_date
FROM kol_events k LEFT JOIN roster r ON r.HCP_ID = k.HCP_ID
GROUP BY k.Event_ID
