WITH buyers AS (
    SELECT user_id, (DATE '2025-04-13' - max(ts)::DATE)::INT AS recency_days, count(*) AS purchases,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue, count(*) OVER () AS n
    FROM raw_events
    WHERE event_type = 'purchase' AND user_id <> '' AND ts::DATE <= DATE '2025-04-13'
    GROUP BY user_id
)
SELECT user_id, user_segment, recency_days, purchases, revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS spend_score
FROM buyers LEFT JOIN shop_users USING (user_id)
