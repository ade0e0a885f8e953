-- HCPs with several roster rows and which attributes disagree.
SELECT HCP_ID,
       count(*) AS row_count,
       count(DISTINCT (HCP_ID, Name, City, State, Specialty, Employment_Type, Status, Join_Date)) AS distinct_rows,
       count(DISTINCT coalesce(array_to_string(list_transform(string_split(lower(Status), ' '), lambda w: upper(w[1:1]) || w[2:]), ' '), chr(0))) > 1 AS status_conflict,
       count(DISTINCT coalesce(array_to_string(list_transform(string_split(lower(Employment_Type), ' '), lambda w: upper(w[1:1]) || w[2:]), ' '), chr(0))) > 1 AS employment_conflict,
       count(DISTINCT coalesce(CAST(Join_Date AS VARCHAR), 'null')) > 1 AS join_date_conflict,
       count(DISTINCT coalesce(Name, chr(0))) > 1 AS name_conflict
FROM hcp_demographics
GROUP BY HCP_ID
HAVING count(*) >= 2
