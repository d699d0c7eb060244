WITH RECURSIVE views AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM raw_events
    WHERE event_type = 'product_view' AND product_id IS NOT NULL AND session_id <> ''
    GROUP BY session_id, product_id
),
nearest AS (
    SELECT a.product_id, b.product_id AS nearest_product,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.sessions, b.sessions
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY similarity DESC, b.product_id) = 1
),
links AS (
    SELECT product_id AS here, nearest_product AS there FROM nearest
    UNION SELECT nearest_product, product_id FROM nearest
),
reachable AS (
    SELECT DISTINCT product_id, product_id AS member FROM views
    UNION SELECT product_id, there FROM reachable JOIN links ON here = member
)
SELECT product_id, nearest_product, similarity, min(member) AS group_id, count(*) AS group_size
FROM reachable LEFT JOIN nearest USING (product_id)
GROUP BY ALL
