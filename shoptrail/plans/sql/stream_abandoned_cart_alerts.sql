SELECT DISTINCT delivery_id, session_id, user_id, product_id,
       arrived_at + INTERVAL 30 MINUTE AS due_at, (product_price * quantity)::DECIMAL(18, 2)
           AS line_value
FROM shop_events a
WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL
    AND NOT EXISTS (FROM shop_events p
                  WHERE p.event_type = 'purchase' AND p.session_id = a.session_id
                    AND p.arrived_at BETWEEN a.arrived_at AND a.arrived_at + INTERVAL 30 MINUTE)
