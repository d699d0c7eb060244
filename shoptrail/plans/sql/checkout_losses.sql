WITH
-- include first_deliveries,
latest AS (
    FROM kept WHERE session_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY session_id, event_type ORDER BY ts DESC NULLS LAST, delivery_id DESC) = 1
),
results AS (
    SELECT coalesce(c.shipping_method, 'unknown') AS shipping_method, c.cart_value,
           if(p.event_id IS NULL, coalesce(e.abandonment_stage, 'unknown'), 'purchased') AS result
    FROM (FROM latest WHERE event_type = 'checkout_start') c
    LEFT JOIN (FROM latest WHERE event_type = 'purchase') p USING (session_id)
    LEFT JOIN (FROM latest WHERE event_type = 'session_end') e USING (session_id)
)
SELECT shipping_method, result, count(*) AS checkouts,
       coalesce(sum(cart_value), 0)::DECIMAL(18, 2) AS cart_value,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY shipping_method) AS share_pct
FROM results
GROUP BY shipping_method, result
