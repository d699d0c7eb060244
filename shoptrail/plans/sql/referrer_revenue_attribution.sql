WITH
-- include first_deliveries,
touches AS (
    SELECT if(t.ts IS NULL, 'unattributed', coalesce(t.referrer, 'unknown')) AS referrer,
           coalesce(p.total_amount, 0) AS amount,
           row_number() OVER (PARTITION BY p.event_id ORDER BY t.ts, t.delivery_id) AS place,
           count(*) OVER (PARTITION BY p.event_id) AS n
    FROM (FROM kept WHERE event_type = 'purchase' AND ts IS NOT NULL AND user_id <> '') p
    LEFT JOIN (FROM kept WHERE event_type = 'session_start') t
        ON t.user_id = p.user_id AND t.ts BETWEEN p.ts - INTERVAL 168 HOUR AND p.ts
)
SELECT referrer, sum(if(place = 1, amount, 0))::DECIMAL(18, 2) AS first_touch_revenue,
       sum(if(place = n, amount, 0))::DECIMAL(18, 2) AS last_touch_revenue,
       fsum(amount / n) AS linear_revenue
FROM touches
GROUP BY referrer
