-- The as-of date and the 24- and 12-month window starts.
WITH
-- include windows
SELECT as_of_date, start_24m, start_12m FROM win
