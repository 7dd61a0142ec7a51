-- Order, payment, review and promotion measures per user and UTC day with facts.
WITH o AS (
  SELECT user_id AS k, date_trunc('day', event_time) AS b, count(*) AS placed,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
         sum(total_amount) FILTER (WHERE status <> 'CANCELLED') AS amt,
         avg(total_amount) FILTER (WHERE status <> 'CANCELLED') AS avg_amt,
         count(DISTINCT shop_id) FILTER (WHERE status <> 'CANCELLED') AS shops
  FROM shop_orders GROUP BY 1, 2
),
p AS (
  SELECT user_id AS k, date_trunc('day', event_time) AS b,
         sum(amount) FILTER (WHERE status = 'COMPLETED') AS paid,
         sum(amount) FILTER (WHERE status = 'REFUNDED') AS refunded,
         count(*) FILTER (WHERE status = 'COMPLETED') AS ok,
         count(*) FILTER (WHERE status = 'FAILED') AS failed
  FROM (SELECT user_id, event_time, status, amount FROM shop_order_payments
        UNION ALL SELECT user_id, event_time, status, amount FROM invoice_payments)
  GROUP BY 1, 2
),
r AS (
  SELECT user_id AS k, date_trunc('day', event_time) AS b,
         count(*) FILTER (WHERE status = 'APPROVED') AS n,
         avg(rating) FILTER (WHERE status = 'APPROVED') AS rating,
         sum(helpful_votes) FILTER (WHERE status = 'APPROVED') AS helpful
  FROM shop_reviews GROUP BY 1, 2
),
u AS (
  SELECT user_id AS k, date_trunc('day', event_time) AS b, count(*) AS n, sum(discount_amount) AS disc
  FROM shop_promotion_usages GROUP BY 1, 2
),
i AS (
  SELECT o.user_id AS k, date_trunc('day', i.event_time) AS b,
         sum(i.quantity) FILTER (WHERE NOT i.is_cancelled AND o.status <> 'CANCELLED') AS qty
  FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id GROUP BY 1, 2
),
keys AS (
  SELECT k, b FROM o UNION SELECT k, b FROM p UNION SELECT k, b FROM r
  UNION SELECT k, b FROM u UNION SELECT k, b FROM i
)
SELECT keys.k AS user_id, keys.b AS bucket,
       coalesce(o.placed, 0)::INTEGER AS orders_placed_count,
       coalesce(o.cancelled, 0)::INTEGER AS orders_cancelled_count,
       coalesce(o.amt, 0)::DOUBLE AS total_order_amount,
       coalesce(o.avg_amt, 0)::DOUBLE AS avg_order_amount,
       coalesce(o.shops, 0)::INTEGER AS unique_shops_ordered_from,
       coalesce(p.paid, 0)::DOUBLE AS total_amount_paid,
       coalesce(p.refunded, 0)::DOUBLE AS total_amount_refunded,
       coalesce(p.ok, 0)::INTEGER AS successful_payments_count,
       coalesce(p.failed, 0)::INTEGER AS failed_payments_count,
       coalesce(r.n, 0)::INTEGER AS reviews_written_count,
       r.rating::DOUBLE AS avg_rating_given,
       coalesce(r.helpful, 0)::INTEGER AS helpful_votes_received,
       coalesce(u.n, 0)::INTEGER AS promotions_used_count,
       coalesce(u.disc, 0)::DOUBLE AS total_discount_amount,
       0::INTEGER AS cart_abandonment_count,
       coalesce(trunc(i.qty), 0)::INTEGER AS total_items_purchased
FROM keys
LEFT JOIN o ON o.k = keys.k AND o.b = keys.b
LEFT JOIN p ON p.k = keys.k AND p.b = keys.b
LEFT JOIN r ON r.k = keys.k AND r.b = keys.b
LEFT JOIN u ON u.k = keys.k AND u.b = keys.b
LEFT JOIN i ON i.k = keys.k AND i.b = keys.b
WHERE keys.k IS NOT NULL
