SELECT ts::DATE AS metric_date, user_id, count(DISTINCT session_id) AS session_count,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'product_view') AS product_views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(session_duration_seconds) FILTER (event_type = 'session_end'), 0)::BIGINT
           AS total_session_duration_seconds,
       (round(100 * total_session_duration_seconds
              / nullif(count(session_duration_seconds) FILTER (event_type = 'session_end'), 0))
        / 100)::DECIMAL(18, 2) AS avg_session_duration_seconds,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2)
           AS total_revenue,
       (round(100 * total_revenue / nullif(purchases, 0)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM raw_events
GROUP BY metric_date, user_id
