WITH views AS (
    SELECT coalesce(product_name, 'Unknown') AS product_name, count(*) AS views
    FROM shop_events WHERE event_type = 'product_view' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY views DESC, product_name)::INT AS rank, *
FROM views
QUALIFY rank <= 10
