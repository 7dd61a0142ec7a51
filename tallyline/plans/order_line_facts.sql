-- Every order line beside its order and product; unknown ones leave nulls.
SELECT i.id, i.order_id, i.product_id, o.user_id, o.shop_id, o.status AS order_status, o.ordered_time,
       p.name AS product_name, p.category, i.quantity, i.total_amount, i.is_cancelled, i.is_refunded
FROM shop_order_items i
LEFT JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN shop_products p ON p.id = i.product_id
