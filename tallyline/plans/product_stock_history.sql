-- Movements of the product with the most movements, newest first.
WITH top AS (SELECT product_id FROM shop_inventory_logs GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::BIGINT AS rank,
       id, product_id, shop_id, change_type, quantity_change, event_time
FROM shop_inventory_logs WHERE product_id = (SELECT product_id FROM top)
