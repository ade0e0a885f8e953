-- Per activity feed: null-key and orphaned rows.
WITH roster AS (SELECT DISTINCT HCP_ID FROM hcp_demographics)
SELECT 'sales_weekly' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_rows,
       count(DISTINCT f.HCP_ID) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_keys
FROM sales_weekly f LEFT JOIN roster r ON r.HCP_ID = f.HCP_ID
UNION ALL
SELECT 'email_activity' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_rows,
       count(DISTINCT f.HCP_ID) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_keys
FROM email_activity f LEFT JOIN roster r ON r.HCP_ID = f.HCP_ID
UNION ALL
SELECT 'calls' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_rows,
       count(DISTINCT f.HCP_ID) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_keys
FROM calls f LEFT JOIN roster r ON r.HCP_ID = f.HCP_ID
UNION ALL
SELECT 'kol_events' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_rows,
       count(DISTINCT f.HCP_ID) FILTER (WHERE f.HCP_ID IS NOT NULL AND r.HCP_ID IS NULL) AS orphan_keys
FROM kol_events f LEFT JOIN roster r ON r.HCP_ID = f.HCP_ID
