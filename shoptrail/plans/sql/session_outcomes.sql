WITH sessions AS (
    SELECT session_id, list(DISTINCT event_type) AS types,
           last(exit_reason ORDER BY ts, event_id) FILTER (event_type = 'session_end')
               AS recorded_reason
    FROM raw_events GROUP BY session_id
)
SELECT session_id,
       CASE WHEN 'purchase' IN types THEN 'purchase_completed'
            WHEN 'checkout_start' IN types THEN 'checkout_abandoned'
            WHEN 'add_to_cart' IN types THEN 'cart_abandoned'
            WHEN recorded_reason = 'browsing_only' THEN 'browsing_only'
            ELSE 'no_items_added' END AS outcome,
       recorded_reason, outcome = recorded_reason AS agrees
FROM sessions
