-- Typed calls rows from landed CSV lines.
WITH lines AS (
    SELECT file_name, line_no, line, regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS feed
    FROM landing_lines
    WHERE starts_with(file_name, 'calls_')
),
data AS (
    SELECT * FROM lines
    WHERE NOT regexp_full_match(line, ' *') AND line_no <> 1
      AND line IS DISTINCT FROM (CASE feed WHEN 'hcp_demographics' THEN 'HCP_ID,Name,City,State,Specialty,Employment_Type,Status,Join_Date' WHEN 'sales_weekly' THEN 'HCP_ID,Week_Start,Our_Brand_Sales,Competitor_Brand_Sales,Channel' WHEN 'email_activity' THEN 'HCP_ID,transaction_id,event_date,activity_status,campaign_id' WHEN 'calls' THEN 'HCP_ID,Date,Record_Type,Planned_Calls,Actual_Calls,Call_Purpose,Quarter' WHEN 'kol_events' THEN 'HCP_ID,Event_ID,Event_Type,Event_Date,Title,Venue' END)
),
parsed AS (SELECT file_name, line_no, list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|"[^"]*$|[^",]+)*)', 1),
                          lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v FROM data)
SELECT file_name, line_no,
       v[1] AS HCP_ID,
       CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[2], '%Y-%m-%d') AS DATE) END AS Date,
       v[3] AS Record_Type,
       CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v[4] AS FLOAT) END AS Planned_Calls,
       CASE WHEN regexp_full_match(v[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v[5] AS FLOAT) END AS Actual_Calls,
       v[6] AS Call_Purpose,
       v[7] AS Quarter
FROM parsed
