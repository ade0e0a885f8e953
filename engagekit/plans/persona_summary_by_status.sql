-- Head-count per status and persona.
WITH emails AS (SELECT * FROM email_activity),
-- include windows,
-- include roster,
-- include activity,
-- include scores,
-- include rules
SELECT Status, persona, count(*) AS hcp_count FROM personas GROUP BY Status, persona
