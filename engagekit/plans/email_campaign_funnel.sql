-- Per campaign: raw funnel counts, distinct transactions and open rate.
SELECT campaign_id,
       count(*) FILTER (WHERE activity_status = 'Sent') AS Sent,
       count(*) FILTER (WHERE activity_status = 'Delivered') AS Delivered,
       count(*) FILTER (WHERE activity_status = 'Opened') AS Opened,
       count(DISTINCT transaction_id) AS transactions,
       count(*) AS event_rows,
       CASE WHEN count(*) FILTER (WHERE activity_status = 'Delivered') = 0
            THEN CASE WHEN count(*) FILTER (WHERE activity_status = 'Opened') > 0 THEN 100.0 ELSE 0.0 END
            ELSE (CAST(100 AS DOUBLE) * count(*) FILTER (WHERE activity_status = 'Opened'))
                 / count(*) FILTER (WHERE activity_status = 'Delivered') END::DOUBLE AS open_rate
FROM email_activity
GROUP BY campaign_id
