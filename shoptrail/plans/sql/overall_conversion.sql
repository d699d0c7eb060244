SELECT count(*) FILTER (event_type = 'session_start') AS sessions,
       count(*) FILTER (event_type = 'product_view') AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       100 * purchases / greatest(views, 1) AS view_conversion,
       if(sessions > 0, 100 * purchases / sessions, 0) AS overall_conversion,
       overall_conversion >= 10 AS target_met
FROM shop_events
