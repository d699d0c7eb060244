WITH
-- include first_deliveries,
owned AS (
    SELECT *, count(*) FILTER (event_type = 'search')
                  OVER (PARTITION BY session_id ORDER BY ts, delivery_id) AS search_no
    FROM kept WHERE ts IS NOT NULL AND session_id <> ''
),
searches AS (
    SELECT trim(regexp_replace(lower(query), '[ \t\r\n]+', ' ', 'g'), ' ') AS term, results_count,
           list(DISTINCT event_type) OVER (PARTITION BY session_id, search_no) AS types
    FROM owned QUALIFY event_type = 'search'
)
SELECT term, count(*) AS searches, count(*) FILTER (results_count = 0) AS zero_results,
       count(*) FILTER ('product_view' IN types) AS with_view,
       count(*) FILTER ('add_to_cart' IN types) AS with_cart,
       count(*) FILTER ('purchase' IN types) AS with_purchase
FROM searches
WHERE term <> ''
GROUP BY term
