-- The invoice number with the greatest numeric sequence for each yyyyMM prefix.
SELECT substr(invoice_number, 4, 6) AS month,
       arg_max(invoice_number, CAST(substr(invoice_number, 10) AS HUGEINT)) AS invoice_number
FROM invoices WHERE regexp_full_match(invoice_number, 'INV[0-9]{6}[0-9]+')
GROUP BY 1
