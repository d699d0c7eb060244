WITH deliveries AS (
    SELECT DISTINCT delivery_id, arrived_at, ts, session_id,
           epoch_us(arrived_at) - epoch_us(ts) AS delay
    FROM shop_events
),
marked AS (
    SELECT *, EXISTS (FROM deliveries e WHERE e.session_id = d.session_id
                      AND e.delivery_id < d.delivery_id AND e.ts > d.ts) AS is_overtaken
    FROM deliveries d
)
SELECT arrived_at::DATE AS arrival_date, count(*) AS deliveries, count(*) - count(ts) AS no_ts,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 10000000) AS over_10s,
       count(*) FILTER (delay > 7200000000) AS over_2h,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_us,
       list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay_us,
       count(*) FILTER (is_overtaken) AS out_of_order
FROM marked
GROUP BY ALL
