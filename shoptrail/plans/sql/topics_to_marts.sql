WITH
-- include decoded_messages,
-- include history_rules,
-- include added_events,
history AS (
    SELECT ts::DATE AS metric_date, event_type, user_id, product_id,
           if(event_type = 'purchase', total_amount, NULL) AS paid
    FROM (SELECT ts, event_type, user_id, product_id, total_amount FROM raw_events
          UNION ALL SELECT ts, event_type, user_id, product_id, total_amount FROM added)
),
days AS (
    SELECT metric_date, count(*) AS events, count(DISTINCT user_id) AS users, sum(paid) AS paid
    FROM history GROUP BY ALL
),
cohorts AS (
    SELECT metric_date, count(*) AS members, sum(paid) AS lifetime
    FROM (SELECT min(metric_date) AS metric_date, sum(paid) AS paid FROM history
          WHERE history.metric_date <= DATE '2025-04-13' GROUP BY user_id)
    GROUP BY ALL
),
sales AS (
    SELECT metric_date, sum(try_cast(line ->> 'quantity' AS INT)) AS units,
           sum(try_cast(line ->> 'subtotal' AS DECIMAL(10, 2))) AS subtotal
    FROM (SELECT ts::DATE AS metric_date, unnest(json_extract(doc, '$.items[*]')) AS line
          FROM added WHERE event_type = 'purchase')
    WHERE (line ->> 'product_id') IS NOT NULL GROUP BY ALL
),
leaders AS (
    SELECT metric_date, product_id FROM history
    WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY metric_date, product_id
    QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY count(*) DESC, product_id) = 1
)
SELECT metric_date, events, users, coalesce(paid, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(members, 0) AS cohort_users,
       coalesce(lifetime, 0)::DECIMAL(18, 2) AS cohort_revenue,
       coalesce(units, 0)::BIGINT AS units_sold,
       coalesce(subtotal, 0)::DECIMAL(18, 2) AS line_revenue, product_id AS top_product_id
FROM days LEFT JOIN cohorts USING (metric_date) LEFT JOIN sales USING (metric_date)
LEFT JOIN leaders USING (metric_date)
