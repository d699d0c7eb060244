WITH refreshes AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-04-13 21:00:00+00',
                                  TIMESTAMPTZ '2025-04-13 23:59:58+00', INTERVAL 2 SECOND))
               AS refresh_at
),
winners AS (
    SELECT refresh_at, max(write_id) AS write_id
    FROM refreshes LEFT JOIN metric_writes ON metric_time <= refresh_at
    GROUP BY refresh_at, metric_key
),
alive AS (
    SELECT refresh_at, metric_key,
           if(metric_time + to_seconds(ttl_seconds) <= refresh_at, NULL, nullif(metric_value, ''))
               AS v
    FROM winners LEFT JOIN metric_writes USING (write_id)
),
texts AS (
    SELECT refresh_at,
           coalesce(max(v) FILTER (metric_key = 'realtime:active_users'), '0') AS users,
           coalesce(max(v) FILTER (metric_key = 'realtime:events_per_second'), '0') AS rate,
           coalesce(max(v) FILTER (metric_key = 'realtime:revenue_last_minute'), '0') AS amount,
           coalesce(max(v) FILTER (metric_key = 'realtime:top_products'), '[]') AS products,
           coalesce(max(v) FILTER (metric_key = 'realtime:event_types'), '{}') AS types
    FROM alive GROUP BY refresh_at
),
sound AS MATERIALIZED (
    FROM texts
    WHERE regexp_full_match(users, '-?\d+') AND isfinite(try_cast(rate AS DOUBLE))
        AND isfinite(try_cast(amount AS DOUBLE)) AND try(json_type(products)) = 'ARRAY'
        AND try(json_type(types)) = 'OBJECT'
        AND list_has_all(['BIGINT', 'UBIGINT'], try(json_type(types, '$.*')))
),
counts AS (
    SELECT *, coalesce((types ->> 'purchase')::BIGINT, 0) AS sales,
           coalesce((types ->> 'product_view')::BIGINT, 1) AS views,
           coalesce((types ->> 'session_start')::BIGINT, 0) AS starts
    FROM sound
),
shown AS (
    SELECT refresh_at, users::BIGINT AS active_users, rate::DOUBLE AS events_per_second,
           amount::DOUBLE AS revenue_last_minute, format('${:,.2f}', amount::DOUBLE)
               AS revenue_text,
           products ->> '$[0].name' AS top_product,
           if(views > 0, 100 * sales / views, 0) AS view_conversion,
           if(starts > 0, 100 * sales / starts, 0) AS overall_conversion,
           overall_conversion >= 10 AS target_met
    FROM counts
)
SELECT refresh_at, active_users IS NOT NULL AS ok, shown.* EXCLUDE (refresh_at)
FROM refreshes LEFT JOIN shown USING (refresh_at)
