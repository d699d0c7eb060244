WITH minutes AS (
    SELECT date_trunc('minute', arrived_at) AS window_start, count(*)::DOUBLE AS total_events,
           count(DISTINCT user_id)::DOUBLE AS active_users,
           nullif(count(*) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_count,
           (sum(total_amount) FILTER (event_type = 'purchase'))::DOUBLE AS revenue,
           avg(total_amount) FILTER (event_type = 'purchase') AS avg_order_value
    FROM shop_events GROUP BY ALL
)
UNPIVOT minutes ON COLUMNS(* EXCLUDE (window_start)) INTO NAME metric_name VALUE metric_value
