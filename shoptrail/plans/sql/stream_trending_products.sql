WITH counts AS (
    SELECT date_trunc('minute', arrived_at) - to_minutes(back) AS window_start, product_id,
           max(product_name) AS product_name, count(*) AS view_count
    FROM shop_events, range(5) AS shifts(back)
    WHERE event_type = 'product_view' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id)::INT
           AS rank,
       product_id, product_name, view_count
FROM counts
QUALIFY rank <= 10
