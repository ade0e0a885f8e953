-- Active HCPs with their earliest join date.
WITH
-- include roster
SELECT HCP_ID, Join_Date FROM canon WHERE Status = 'Active'
