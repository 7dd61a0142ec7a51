-- Values of keys that should be unique but are held by two or more rows.
SELECT 'global_events.event_id' AS key, event_id AS value, count(*)::BIGINT AS rows
FROM global_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'request_response_logs.id', id, count(*)
FROM request_response_logs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders.order_number', order_number, count(*)
FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL SELECT 'invoices.invoice_number', invoice_number, count(*)
FROM invoices WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING count(*) > 1
UNION ALL SELECT 'shop_order_payments.transaction_reference', transaction_reference, count(*)
FROM shop_order_payments WHERE transaction_reference IS NOT NULL GROUP BY transaction_reference HAVING count(*) > 1
UNION ALL SELECT 'invoice_payments.transaction_reference', transaction_reference, count(*)
FROM invoice_payments WHERE transaction_reference IS NOT NULL GROUP BY transaction_reference HAVING count(*) > 1
UNION ALL SELECT 'shop_products.shop_id,sku', CAST(shop_id AS VARCHAR) || '/' || sku, count(*)
FROM shop_products WHERE shop_id IS NOT NULL AND sku IS NOT NULL GROUP BY shop_id, sku HAVING count(*) > 1
