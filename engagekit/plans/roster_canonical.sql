-- One canonical roster row per HCP.
WITH
-- include roster
SELECT HCP_ID, Name, City, State, Specialty, Employment_Type, Status, Join_Date FROM canon
