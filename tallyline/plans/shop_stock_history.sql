-- Movements of the shop with the most movements, newest first.
WITH top AS (SELECT shop_id FROM shop_inventory_logs GROUP BY 1 ORDER BY count(*) DESC, shop_id LIMIT 1)
SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::BIGINT AS rank,
       id, product_id, shop_id, change_type, quantity_change, event_time
FROM shop_inventory_logs WHERE shop_id = (SELECT shop_id FROM top)
