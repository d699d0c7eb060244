SELECT row_number() OVER (ORDER BY count(*) DESC, product_name, product_category)::INT AS rank,
       product_name, product_category, count(*) AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase', total_amount, 0))::DECIMAL(18, 2) AS revenue
FROM raw_events
WHERE product_name IS NOT NULL
GROUP BY product_name, product_category
QUALIFY rank <= 20
