WITH seen AS (
    SELECT user_id, max_by(COLUMNS(['user_name', 'user_segment', 'device', 'city', 'country']),
                           (ingestion_timestamp, ts, event_id))
    FROM raw_events WHERE user_id <> '' GROUP BY user_id
),
merged AS (
    SELECT coalesce(u.user_id, s.user_id) AS user_id, u AS profile,
           coalesce(s.user_name, u.name) AS name, email,
           coalesce(s.user_segment, u.user_segment) AS user_segment,
           coalesce(s.device, u.device) AS device, coalesce(s.city, u.city) AS city,
           coalesce(s.country, u.country) AS country, join_date
    FROM shop_users u FULL JOIN seen s ON u.user_id = s.user_id
)
SELECT user_id,
       CASE WHEN profile.user_id IS NULL THEN 'inserted'
            WHEN [name, user_segment, device, city, country] IS DISTINCT FROM
                 [profile.name, profile.user_segment, profile.device, profile.city, profile.country]
                THEN 'updated'
            ELSE 'kept' END AS change,
       * EXCLUDE (user_id, profile)
FROM merged
