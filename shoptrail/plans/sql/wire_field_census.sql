WITH
-- include decoded_messages,
fields AS (SELECT event_type, broker_ts, doc, unnest(json_keys(doc)) AS field_name FROM wire),
known AS (
    SELECT if(column_name = 'ts', 'timestamp', column_name)
    FROM (DESCRIBE shop_events)
    WHERE column_name NOT IN ('delivery_id', 'arrived_at')
),
census AS (
    SELECT coalesce(event_type, 'unknown') AS event_type, field_name,
           CASE WHEN json_type(doc, field_name) = 'VARCHAR' THEN 'string'
                WHEN json_type(doc, field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(doc, field_name)) END AS json_kind,
           count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
    FROM fields
    GROUP BY ALL
)
SELECT *, field_name IN (FROM known) AS declared FROM census
