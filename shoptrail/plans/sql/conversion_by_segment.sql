WITH events AS (
    SELECT * REPLACE (coalesce(user_segment, 'unknown') AS user_segment,
                      coalesce(device, 'unknown') AS device,
                      coalesce(country, 'unknown') AS country)
    FROM raw_events
)
SELECT user_segment, device, country, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'session_start') AS sessions,
       count(*) FILTER (event_type = 'product_view') AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue,
       100 * purchases / greatest(views, 1) AS view_conversion,
       if(sessions > 0, 100 * purchases / sessions, 0) AS overall_conversion,
       overall_conversion >= 10 AS target_met
FROM events
GROUP BY CUBE (user_segment, device, country)
