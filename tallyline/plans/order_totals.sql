-- Order subtotal from all its lines and total with tax, shipping and discount, in cents.
WITH lines AS (
  SELECT order_id, sum(CAST(round(quantity * unit_price, 2) AS DECIMAL(18, 2))) AS s
  FROM shop_order_items GROUP BY order_id
)
SELECT id AS order_id, sub AS subtotal, tot AS total, tot <> total_amount AS mismatch FROM (
  SELECT o.id, o.total_amount, CAST(coalesce(l.s, 0) AS DOUBLE) AS sub,
         CAST(coalesce(l.s, 0) + CAST(coalesce(o.tax_amount, 0) AS DECIMAL(18, 2))
              + CAST(coalesce(o.shipping_amount, 0) AS DECIMAL(18, 2))
              - CAST(coalesce(o.discount_amount, 0) AS DECIMAL(18, 2)) AS DOUBLE) AS tot
  FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.id)
