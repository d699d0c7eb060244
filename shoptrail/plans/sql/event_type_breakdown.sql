WITH counts AS (
    SELECT coalesce(event_type, 'unknown') AS event_type, count(*) AS event_count
    FROM shop_events GROUP BY ALL
)
SELECT event_type,
       replace(array_to_string(
           [if(regexp_matches(event_type[i - 1], '\pL'), lower(event_type[i]), upper(event_type[i]))
            FOR i IN generate_series(1, length(event_type))], ''), '_', ' ') AS label,
       event_count, 100 * event_count / sum(event_count) OVER () AS share_pct
FROM counts
