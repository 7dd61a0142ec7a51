-- Invoice status as of 2025-04-01 00:00 UTC from completed payments and the due date.
WITH paid AS (
  SELECT invoice_id, sum(CAST(amount AS DECIMAL(18, 2))) AS paid FROM invoice_payments
  WHERE status = 'COMPLETED' GROUP BY invoice_id
),
st AS (
  SELECT i.invoice_id, i.user_id, CAST(coalesce(p.paid, 0) AS DOUBLE) AS paid,
         CASE WHEN i.status IN ('CANCELLED', 'REFUNDED') THEN i.status
              WHEN CAST(coalesce(p.paid, 0) AS DOUBLE) >= i.total_amount THEN 'PAID'
              WHEN coalesce(p.paid, 0) > 0 THEN 'PARTIALLY_PAID'
              WHEN TIMESTAMPTZ '2025-04-01 00:00:00+00' > i.due_date THEN 'OVERDUE'
              ELSE i.status END AS status
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.invoice_id
)
SELECT invoice_id, paid, status FROM st
