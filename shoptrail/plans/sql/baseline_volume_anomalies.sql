WITH busy AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS n FROM shop_events GROUP BY ALL
),
hours AS (
    SELECT hour_start, coalesce(n, 0) AS event_count
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
              AS hour_start FROM busy)
    LEFT JOIN busy USING (hour_start)
),
earlier AS (
    SELECT h.*, list(p.event_count) AS counts
    FROM hours h, range(1, 8) AS back(days)
    LEFT JOIN hours p ON p.hour_start = h.hour_start - to_hours(24 * days)
    GROUP BY ALL
),
baselines AS (
    SELECT *, if(list_count(counts) = 7, list_sort(counts)[4], NULL) AS middle FROM earlier
)
SELECT hour_start, event_count, middle AS baseline_median,
       list_sort([abs(n - middle) FOR n IN counts])[4] AS baseline_spread,
       CASE WHEN middle IS NULL THEN 'no_baseline'
            WHEN event_count - middle > 5 * greatest(baseline_spread, 1) THEN 'high'
            WHEN middle - event_count > 5 * greatest(baseline_spread, 1) THEN 'low'
            ELSE 'normal' END AS verdict
FROM baselines
