WITH
-- include first_deliveries,
reports AS (SELECT session_id, max_by(cart_value, delivery_id) AS reported FROM kept GROUP BY ALL)
SELECT session_id, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) FILTER (product_price IS NULL OR quantity IS NULL) AS unpriced_lines,
       coalesce(sum(product_price * quantity), 0)::DECIMAL(18, 2) AS cart_value,
       reported AS reported_value
FROM kept JOIN reports USING (session_id)
WHERE event_type = 'add_to_cart'
GROUP BY ALL
