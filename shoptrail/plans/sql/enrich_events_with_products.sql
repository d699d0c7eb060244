SELECT delivery_id, event_type, e.product_id, p.product_id IS NOT NULL AS listed,
       coalesce(product_name, p.name) AS product_name,
       coalesce(product_category, p.category) AS product_category,
       coalesce(product_price, p.price) AS product_price,
       coalesce(product_rating, p.rating) AS product_rating,
       p.price AS list_price
FROM shop_events e LEFT JOIN shop_products p ON e.product_id = p.product_id
WHERE e.product_id IS NOT NULL
