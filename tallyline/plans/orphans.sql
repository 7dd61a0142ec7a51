-- Rows breaking each foreign key between the commerce tables; null keys are not orphans.
SELECT 'shop_order_items.order_id' AS child, 'shop_orders.id' AS parent,
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))::BIGINT AS orphans
FROM shop_order_items
UNION ALL SELECT 'shop_order_items.product_id', 'shop_products.id',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL))
FROM shop_order_items
UNION ALL SELECT 'shop_order_payments.order_id', 'shop_orders.id',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))
FROM shop_order_payments
UNION ALL SELECT 'invoice_payments.invoice_id', 'invoices.invoice_id',
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL))
FROM invoice_payments
UNION ALL SELECT 'shop_inventory_logs.product_id', 'shop_products.id',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL))
FROM shop_inventory_logs
UNION ALL SELECT 'shop_promotion_usages.promotion_id', 'shop_promotions.id',
       count(*) FILTER (WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT id FROM shop_promotions WHERE id IS NOT NULL))
FROM shop_promotion_usages
UNION ALL SELECT 'shop_promotion_usages.order_id', 'shop_orders.id',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))
FROM shop_promotion_usages
UNION ALL SELECT 'shop_reviews.product_id', 'shop_products.id',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL))
FROM shop_reviews
UNION ALL SELECT 'shop_reviews.order_id', 'shop_orders.id',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))
FROM shop_reviews
