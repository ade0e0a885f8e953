-- Stored label values and whether they are recognised.
SELECT 'hcp_demographics' AS table_name, 'Employment_Type' AS column_name, Employment_Type AS value, count(*) AS row_count,
       coalesce(array_to_string(list_transform(string_split(lower(Employment_Type), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') = 'Permanent', false) AS recognized
FROM hcp_demographics GROUP BY Employment_Type
UNION ALL
SELECT 'hcp_demographics', 'Status', Status, count(*), coalesce(array_to_string(list_transform(string_split(lower(Status), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') = 'Active', false)
FROM hcp_demographics GROUP BY Status
UNION ALL
SELECT 'email_activity', 'activity_status', activity_status, count(*),
       coalesce(activity_status IN ('Sent', 'Delivered', 'Opened'), false)
FROM email_activity GROUP BY activity_status
UNION ALL
SELECT 'calls', 'Record_Type', Record_Type, count(*), coalesce(Record_Type IN ('Planned', 'Actual'), false)
FROM calls GROUP BY Record_Type
