-- Movements whose recorded before and after quantities disagree with the recomputed ledger.
WITH ledger AS (
  SELECT l.id, l.product_id, p.status AS start_status,
         p.stock_quantity + sum(l.quantity_change) OVER w - l.quantity_change AS stock_before,
         p.stock_quantity + sum(l.quantity_change) OVER w AS stock_after,
         l.quantity_before, l.quantity_after
  FROM shop_inventory_logs l JOIN shop_products p ON p.id = l.product_id
  WINDOW w AS (PARTITION BY l.product_id ORDER BY l.event_time, l.id ROWS UNBOUNDED PRECEDING)
)
SELECT id, quantity_before, stock_before::BIGINT AS stock_before, quantity_after, stock_after::BIGINT AS stock_after
FROM ledger WHERE quantity_before <> stock_before OR quantity_after <> stock_after
