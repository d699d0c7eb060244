WITH
-- include first_deliveries,
versions AS (
    SELECT event_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (delivery_id, arrived_at) FROM shop_events)
    GROUP BY ALL
),
copies AS (SELECT event_id, count(DISTINCT delivery_id) AS deliveries FROM shop_events GROUP BY ALL)
SELECT event_id, delivery_id, arrived_at, ts, event_type, session_id, user_id, device, total_amount,
       deliveries, versions > 1 AS conflicting
FROM kept JOIN versions USING (event_id) JOIN copies USING (event_id)
