lines AS (
    SELECT event_id, order_id, user_id, ts,
           generate_subscripts(items, 1)::INT AS line_no, unnest(items) AS line
    FROM kept
    WHERE event_type = 'purchase'
)
