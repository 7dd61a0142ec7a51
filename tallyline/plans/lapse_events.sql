-- Invoices that went overdue, promotions that ended and cards that expired from 2025-02-01 to 2025-04-01 UTC.
WITH paid AS (
  SELECT i.invoice_id, sum(CAST(p.amount AS DECIMAL(18, 2))) AS paid
  FROM invoices i JOIN invoice_payments p ON p.invoice_id = i.invoice_id
  WHERE p.status = 'COMPLETED' AND p.completed_time <= i.due_date GROUP BY i.invoice_id
),
items AS (
  SELECT 'INVOICE_OVERDUE' AS event_type, i.invoice_id AS item_id, i.due_date AS event_time, i.user_id, i.shop_id
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.invoice_id
  WHERE i.status NOT IN ('CANCELLED', 'REFUNDED') AND coalesce(p.paid, 0) <= 0 AND coalesce(p.paid, 0) < i.total_amount
  UNION ALL
  SELECT 'PROMOTION_EXPIRED', id, valid_until, NULL, shop_id FROM shop_promotions WHERE status = 'ACTIVE'
  UNION ALL
  SELECT 'PAYMENT_METHOD_EXPIRED', id,
         CAST(strptime(expiry_year || '-' || expiry_month, '%Y-%m') + INTERVAL 1 MONTH AS TIMESTAMPTZ), user_id, NULL
  FROM user_payment_methods
  WHERE status = 'ACTIVE' AND regexp_full_match(expiry_month, '0[1-9]|1[0-2]') AND regexp_full_match(expiry_year, '[0-9]{4}')
)
SELECT * FROM items
WHERE event_time > TIMESTAMPTZ '2025-02-01 00:00:00+00' AND event_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
