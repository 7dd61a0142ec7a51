-- Order, revenue, stock, review and promotion measures per shop and UTC day with facts.
WITH ledger AS (
  SELECT l.id, l.product_id, l.event_time, l.change_type,
         p.stock_quantity + sum(l.quantity_change) OVER (PARTITION BY l.product_id ORDER BY l.event_time, l.id
                                                         ROWS UNBOUNDED PRECEDING) AS stock_after
  FROM shop_inventory_logs l JOIN shop_products p ON p.id = l.product_id
),
o AS (
  SELECT shop_id AS k, date_trunc('day', event_time) AS b, count(*) AS received,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
         sum(total_amount) FILTER (WHERE status <> 'CANCELLED') AS amt,
         avg(total_amount) FILTER (WHERE status <> 'CANCELLED') AS avg_amt,
         count(DISTINCT user_id) FILTER (WHERE status <> 'CANCELLED') AS customers,
         sum(subtotal) FILTER (WHERE status <> 'CANCELLED') AS gross,
         sum(coalesce(discount_amount, 0)) FILTER (WHERE status <> 'CANCELLED') AS disc
  FROM shop_orders GROUP BY 1, 2
),
i AS (
  SELECT o.shop_id AS k, date_trunc('day', i.event_time) AS b,
         sum(i.quantity) FILTER (WHERE NOT i.is_cancelled AND o.status <> 'CANCELLED') AS qty,
         count(DISTINCT i.product_id) FILTER (WHERE NOT i.is_cancelled AND o.status <> 'CANCELLED') AS products
  FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id GROUP BY 1, 2
),
p AS (
  SELECT shop_id AS k, date_trunc('day', event_time) AS b,
         sum(amount) FILTER (WHERE status = 'REFUNDED') AS refunds
  FROM shop_order_payments GROUP BY 1, 2
),
r AS (
  SELECT shop_id AS k, date_trunc('day', event_time) AS b,
         count(*) FILTER (WHERE status = 'APPROVED') AS n,
         avg(rating) FILTER (WHERE status = 'APPROVED') AS rating,
         count(*) FILTER (WHERE status = 'APPROVED' AND rating = 1) AS one,
         count(*) FILTER (WHERE status = 'APPROVED' AND rating = 5) AS five
  FROM shop_reviews GROUP BY 1, 2
),
u AS (
  SELECT pr.shop_id AS k, date_trunc('day', u.event_time) AS b, count(*) AS n
  FROM shop_promotion_usages u JOIN shop_promotions pr ON pr.id = u.promotion_id GROUP BY 1, 2
),
m AS (SELECT DISTINCT shop_id AS k, date_trunc('day', event_time) AS b FROM shop_inventory_logs),
keys AS (
  SELECT k, b FROM o UNION SELECT k, b FROM i UNION SELECT k, b FROM p UNION SELECT k, b FROM r
  UNION SELECT k, b FROM u UNION SELECT k, b FROM m
),
levels AS (
  SELECT keys.k, keys.b, pr.id, pr.low_stock_threshold, pr.cost_price,
         coalesce((SELECT arg_max(l.stock_after, (l.event_time, l.id)) FROM ledger l
                   WHERE l.product_id = pr.id AND l.event_time < keys.b + INTERVAL 1 DAY),
                  pr.stock_quantity) AS level
  FROM keys JOIN shop_products pr ON pr.shop_id = keys.k
),
stock AS (
  SELECT k, b, count(*) FILTER (WHERE level > 0 AND level <= low_stock_threshold) AS low,
         count(*) FILTER (WHERE level <= 0) AS out_n,
         sum(CASE WHEN level > 0 THEN level * coalesce(cost_price, 0) ELSE 0 END) AS value
  FROM levels GROUP BY k, b
),
promos AS (
  SELECT keys.k, keys.b, count(*) AS n FROM keys JOIN shop_promotions pr ON pr.shop_id = keys.k
  WHERE pr.status = 'ACTIVE' AND pr.valid_from < keys.b + INTERVAL 1 DAY AND pr.valid_until >= keys.b
  GROUP BY 1, 2
)
SELECT keys.k AS shop_id, keys.b AS bucket,
       coalesce(o.received, 0)::INTEGER AS orders_received_count,
       coalesce(o.cancelled, 0)::INTEGER AS orders_cancelled_count,
       coalesce(o.amt, 0)::DOUBLE AS total_order_amount,
       coalesce(o.avg_amt, 0)::DOUBLE AS avg_order_amount,
       coalesce(o.customers, 0)::INTEGER AS unique_customers_count,
       coalesce(trunc(i.qty), 0)::INTEGER AS total_products_sold,
       coalesce(i.products, 0)::INTEGER AS unique_products_sold,
       coalesce(s.low, 0)::INTEGER AS low_stock_products_count,
       coalesce(s.out_n, 0)::INTEGER AS out_of_stock_products_count,
       coalesce(o.gross, 0)::DOUBLE AS gross_revenue,
       (coalesce(o.gross, 0) - coalesce(o.disc, 0) - coalesce(p.refunds, 0))::DOUBLE AS net_revenue,
       coalesce(o.disc, 0)::DOUBLE AS total_discounts_given,
       coalesce(p.refunds, 0)::DOUBLE AS total_refunds_amount,
       coalesce(r.n, 0)::INTEGER AS reviews_received_count,
       r.rating::DOUBLE AS avg_rating_received,
       coalesce(r.one, 0)::INTEGER AS one_star_reviews_count,
       coalesce(r.five, 0)::INTEGER AS five_star_reviews_count,
       coalesce(pm.n, 0)::INTEGER AS active_promotions_count,
       coalesce(u.n, 0)::INTEGER AS promotions_used_count,
       coalesce(s.value, 0)::DOUBLE AS inventory_value
FROM keys
LEFT JOIN o ON o.k = keys.k AND o.b = keys.b
LEFT JOIN i ON i.k = keys.k AND i.b = keys.b
LEFT JOIN p ON p.k = keys.k AND p.b = keys.b
LEFT JOIN r ON r.k = keys.k AND r.b = keys.b
LEFT JOIN u ON u.k = keys.k AND u.b = keys.b
LEFT JOIN stock s ON s.k = keys.k AND s.b = keys.b
LEFT JOIN promos pm ON pm.k = keys.k AND pm.b = keys.b
WHERE keys.k IS NOT NULL
