-- Due date from the issue date and payment terms; the opening total is the amount.
SELECT invoice_id,
       issue_date + to_days(CASE payment_terms WHEN 'IMMEDIATE' THEN 0 WHEN 'NET_15' THEN 15 WHEN 'NET_30' THEN 30
                                               WHEN 'NET_45' THEN 45 WHEN 'NET_60' THEN 60
                                               WHEN 'CUSTOM' THEN coalesce(payment_term_days, 0) END) AS due_date,
       invoice_amount AS opening_total
FROM invoices
