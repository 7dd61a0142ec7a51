-- One SALE stock movement per order line, cancelled lines included.
SELECT i.id AS item_id, i.order_id, i.product_id, o.shop_id, 'SALE' AS change_type,
       CAST(-trunc(i.quantity) AS INTEGER) AS quantity_change
FROM shop_order_items i LEFT JOIN shop_orders o ON o.id = i.order_id
