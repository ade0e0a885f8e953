-- Typed email_activity rows from landed CSV lines.
WITH lines AS (
    SELECT file_name, line_no, line, regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS feed
    FROM landing_lines
    WHERE starts_with(file_name, 'email_activity_')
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
       v[2] AS transaction_id,
       CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(v[3], '%Y-%m-%d %H:%M:%S')) WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}') THEN timezone('UTC', try_strptime(v[3], '%Y-%m-%d %H:%M:%S.%f')) END AS event_date,
       v[4] AS activity_status,
       v[5] AS campaign_id
FROM parsed
