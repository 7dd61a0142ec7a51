-- Order line subtotal and total recomputed in cents, flagged when the stored ones differ.
SELECT id, subtotal, total, subtotal <> stored_subtotal OR total <> stored_total AS mismatch FROM (
  SELECT id, subtotal AS stored_subtotal, total_amount AS stored_total,
         round(quantity * unit_price, 2) AS subtotal,
         round(round(quantity * unit_price, 2) - coalesce(discount_amount, 0), 2) AS total
  FROM shop_order_items)
