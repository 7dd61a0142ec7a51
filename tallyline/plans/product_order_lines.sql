-- Per product: its live order lines and units, and its reviews of any status.
WITH live AS (
  SELECT i.product_id, count(*) AS lines, sum(i.quantity) AS units
  FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE NOT i.is_cancelled AND o.status <> 'CANCELLED' GROUP BY i.product_id
),
rv AS (SELECT product_id, count(*) AS n FROM shop_reviews GROUP BY product_id)
SELECT p.id AS product_id, coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.units, 0)::DOUBLE AS units,
       coalesce(r.n, 0)::BIGINT AS reviews
FROM shop_products p LEFT JOIN live l ON l.product_id = p.id LEFT JOIN rv r ON r.product_id = p.id
