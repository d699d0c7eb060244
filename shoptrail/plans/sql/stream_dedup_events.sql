WITH deliveries AS (
    SELECT DISTINCT delivery_id, event_id, arrived_at, ts, event_type, user_id, total_amount
    FROM shop_events
)
FROM deliveries d
WHERE NOT EXISTS (FROM deliveries e WHERE e.event_id = d.event_id
                  AND (e.arrived_at, e.delivery_id) < (d.arrived_at, d.delivery_id)
                  AND e.arrived_at >= d.arrived_at - INTERVAL 168 HOUR)
