-- Invoice total as amount plus tax less discount, in cents, and whether the stored total differs.
SELECT invoice_id, t AS total, t <> total_amount AS differs FROM (
  SELECT invoice_id, total_amount,
         CAST(CAST(invoice_amount AS DECIMAL(18, 2)) + CAST(coalesce(tax_amount, 0) AS DECIMAL(18, 2))
              - CAST(coalesce(discount_amount, 0) AS DECIMAL(18, 2)) AS DOUBLE) AS t
  FROM invoices)
