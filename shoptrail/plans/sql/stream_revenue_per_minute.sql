SELECT date_trunc('minute', arrived_at) AS window_start,
       sum(total_amount)::DECIMAL(18, 2) AS revenue, count(*) AS purchase_count,
       (round(100 * revenue / nullif(count(total_amount), 0)) / 100)::DECIMAL(18, 2)
           AS avg_order_value
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY window_start
