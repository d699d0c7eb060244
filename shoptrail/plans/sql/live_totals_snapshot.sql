WITH
-- include decoded_messages,
events AS (FROM wire WHERE decoded),
numbers AS (
    SELECT 'active_users' AS name, '' AS entry, NULL AS rank,
           count(DISTINCT nullif(user_id, ''))::DECIMAL(18, 2) AS number
    FROM events
    UNION ALL
    SELECT 'events_per_second', '', NULL,
           (round(1e8 * count(*) / greatest(1e6, epoch_us(max(broker_ts)) - epoch_us(min(broker_ts))))
            / 100)::DECIMAL(18, 2)
    FROM events
    UNION ALL
    SELECT 'revenue_last_minute', '', NULL, coalesce(sum(total_amount), 0)
    FROM events
    WHERE event_type = 'purchase'
        AND broker_ts >= (SELECT date_trunc('minute', max(broker_ts)) FROM events)
    UNION ALL
    SELECT 'event_types', coalesce(event_type, 'unknown'), NULL, count(*) FROM events GROUP BY 2
    UNION ALL
    SELECT 'top_products', coalesce(product_name, 'Unknown') AS product,
           row_number() OVER (ORDER BY count(*) DESC, product) AS place, count(*)
    FROM events WHERE event_type = 'product_view' GROUP BY product QUALIFY place <= 10
)
SELECT 'realtime:' || name AS metric_key, entry, rank::INT AS rank, number::DECIMAL(18, 2)
           AS metric_value,
       if(name IN ('active_users', 'top_products'), 300, 60) AS ttl_seconds
FROM numbers
