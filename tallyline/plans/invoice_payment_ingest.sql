-- Invoice payments accepted when their invoice exists, rejected otherwise.
SELECT p.id, p.invoice_id, i.invoice_id IS NOT NULL AS accepted,
       CASE WHEN i.invoice_id IS NULL THEN 'unknown invoice' END AS reject_reason
FROM invoice_payments p LEFT JOIN (SELECT DISTINCT invoice_id FROM invoices) i ON i.invoice_id = p.invoice_id
