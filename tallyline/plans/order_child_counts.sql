-- Per order: its lines, payments and reviews.
SELECT o.id AS order_id,
       (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.id)::BIGINT AS items,
       (SELECT count(*) FROM shop_order_payments p WHERE p.order_id = o.id)::BIGINT AS payments,
       (SELECT count(*) FROM shop_reviews r WHERE r.order_id = o.id)::BIGINT AS reviews
FROM shop_orders o
