SELECT date_trunc('minute', arrived_at) AS window_start, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, if(count(*) < 10, 'low', 'high') AS direction
FROM shop_events
GROUP BY window_start
HAVING event_count NOT BETWEEN 10 AND 10000
