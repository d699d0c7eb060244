WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY epoch_us(ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n
    FROM raw_events WHERE event_type = 'product_view' AND session_id <> ''
)
SELECT session_id, max(n) AS peak_views, first(ts ORDER BY n DESC, ts) AS peak_at,
       count(*) AS views, count(DISTINCT product_id) AS products
FROM counted
GROUP BY session_id
HAVING peak_views >= 20
