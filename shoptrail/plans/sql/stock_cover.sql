WITH
-- include first_deliveries,
-- include purchased_lines
SELECT p.product_id, stock, coalesce(sum(line.quantity), 0)::BIGINT AS units_sold,
       if(units_sold > 0, 7 * stock::BIGINT / units_sold, NULL) AS cover_days,
       coalesce(cover_days < 7, false) AS runs_out
FROM shop_products p
LEFT JOIN lines ON line.product_id = p.product_id AND ts::DATE BETWEEN '2025-04-07' AND '2025-04-13'
GROUP BY p.product_id, stock
