-- Roster rows with Employment_Type and Status title-cased.
SELECT HCP_ID, Name, City, State, Specialty,
       array_to_string(list_transform(string_split(lower(Employment_Type), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS Employment_Type,
       array_to_string(list_transform(string_split(lower(Status), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS Status,
       Join_Date
FROM hcp_demographics
