-- Validation verdict for every landed data line of all five feeds.
WITH lines AS (
    SELECT file_name, line_no, line, regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS feed
    FROM landing_lines
    
),
data AS (
    SELECT * FROM lines
    WHERE NOT regexp_full_match(line, ' *') AND line_no <> 1
      AND line IS DISTINCT FROM (CASE feed WHEN 'hcp_demographics' THEN 'HCP_ID,Name,City,State,Specialty,Employment_Type,Status,Join_Date' WHEN 'sales_weekly' THEN 'HCP_ID,Week_Start,Our_Brand_Sales,Competitor_Brand_Sales,Channel' WHEN 'email_activity' THEN 'HCP_ID,transaction_id,event_date,activity_status,campaign_id' WHEN 'calls' THEN 'HCP_ID,Date,Record_Type,Planned_Calls,Actual_Calls,Call_Purpose,Quarter' WHEN 'kol_events' THEN 'HCP_ID,Event_ID,Event_Type,Event_Date,Title,Venue' END)
),
parsed AS (
    SELECT file_name, line_no, feed, len(regexp_extract_all(',' || line, ',((?:"[^"]*"|"[^"]*$|[^",]+)*)', 1)) AS field_count, list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|"[^"]*$|[^",]+)*)', 1),
                          lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v FROM data
),
judged AS (
    SELECT file_name, line_no, feed, CAST(field_count AS INTEGER) AS field_count,
           CASE WHEN field_count IS DISTINCT FROM (CASE feed WHEN 'hcp_demographics' THEN 8 WHEN 'sales_weekly' THEN 5 WHEN 'email_activity' THEN 5 WHEN 'calls' THEN 7 WHEN 'kol_events' THEN 6 END) THEN 'field_count'
                WHEN v[1] IS NULL THEN 'missing_key'
                WHEN NOT coalesce(CASE feed WHEN 'hcp_demographics' THEN (v[8] IS NULL OR (CASE WHEN regexp_full_match(v[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[8], '%Y-%m-%d') AS DATE) END) IS NOT NULL) WHEN 'sales_weekly' THEN (v[2] IS NULL OR (CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[2], '%Y-%m-%d') AS DATE) END) IS NOT NULL) AND (v[3] IS NULL OR (CASE WHEN regexp_full_match(v[3], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v[3] AS DOUBLE) END) IS NOT NULL) AND (v[4] IS NULL OR (CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v[4] AS DOUBLE) END) IS NOT NULL) WHEN 'email_activity' THEN (v[3] IS NULL OR (CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(v[3], '%Y-%m-%d %H:%M:%S')) WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}') THEN timezone('UTC', try_strptime(v[3], '%Y-%m-%d %H:%M:%S.%f')) END) IS NOT NULL) WHEN 'calls' THEN (v[2] IS NULL OR (CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[2], '%Y-%m-%d') AS DATE) END) IS NOT NULL) AND (v[4] IS NULL OR (CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v[4] AS FLOAT) END) IS NOT NULL) AND (v[5] IS NULL OR (CASE WHEN regexp_full_match(v[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v[5] AS FLOAT) END) IS NOT NULL) WHEN 'kol_events' THEN (v[4] IS NULL OR (CASE WHEN regexp_full_match(v[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[4], '%Y-%m-%d') AS DATE) END) IS NOT NULL) END, false) THEN 'bad_value' END AS reason
    FROM parsed
)
SELECT file_name, line_no, feed, field_count, reason IS NULL AS valid, reason FROM judged
