-- One canonical row per HCP.
flags AS (
    SELECT HCP_ID,
           coalesce(bool_or(array_to_string(list_transform(string_split(lower(Employment_Type), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') = 'Permanent'), false) AS perm,
           coalesce(bool_or(array_to_string(list_transform(string_split(lower(Status), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') = 'Active'), false) AS act,
           min(Join_Date) AS Join_Date
    FROM hcp_demographics GROUP BY HCP_ID
),
picked AS (
    SELECT HCP_ID, Name, City, State, Specialty,
           row_number() OVER (PARTITION BY HCP_ID ORDER BY Join_Date NULLS LAST, Name NULLS FIRST,
                              City NULLS FIRST, State NULLS FIRST, Specialty NULLS FIRST) AS rn
    FROM hcp_demographics
),
canon AS (
    SELECT f.HCP_ID, p.Name, p.City, p.State, p.Specialty,
           CASE WHEN f.perm THEN 'Permanent' ELSE 'Temporary' END AS Employment_Type,
           CASE WHEN f.act THEN 'Active' ELSE 'Terminated' END AS Status,
           f.Join_Date
    FROM flags f JOIN picked p ON p.HCP_ID IS NOT DISTINCT FROM f.HCP_ID AND p.rn = 1
)
