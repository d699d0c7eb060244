kept AS (
    SELECT * FROM shop_events
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1
)
