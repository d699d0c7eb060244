WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (delivery_id, arrived_at, ts), ts AS timestamp
    FROM shop_events
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM numbered) ON COLUMNS(* EXCLUDE (row_no))
    INTO NAME field VALUE content
),
fields AS (
    SELECT row_no::BIGINT AS row_no, string_agg(field, ',' ORDER BY field) AS field_names
    FROM cells GROUP BY ALL
)
SELECT event_id,
       replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text,
       event_type, user_name, location.city AS city, total_amount, len(items)::INT AS line_count,
       coalesce(field_names, '') AS field_names
FROM numbered LEFT JOIN fields USING (row_no)
