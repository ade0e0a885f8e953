-- Month-over-month persona moves between consecutive month ends, 2024-01 to 2024-06.
WITH dates AS (
    SELECT d AS as_of_date,
           CAST(d - INTERVAL 24 MONTH AS DATE) AS start_24m,
           CAST(d - INTERVAL 12 MONTH AS DATE) AS start_12m
    FROM (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31'), (DATE '2024-04-30'), (DATE '2024-05-31'), (DATE '2024-06-30')) AS t(d)
),
-- include roster,
-- include history,
-- include rules,
hist AS (SELECT as_of_date, HCP_ID, persona FROM personas)
SELECT a.as_of_date AS from_date, b.as_of_date AS to_date, a.persona AS from_persona, b.persona AS to_persona,
       count(*) AS hcp_count
FROM hist a JOIN hist b
  ON b.HCP_ID = a.HCP_ID AND b.as_of_date = last_day(CAST(a.as_of_date + INTERVAL 1 MONTH AS DATE))
GROUP BY 1, 2, 3, 4
