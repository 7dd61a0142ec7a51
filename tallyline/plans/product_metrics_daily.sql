-- Sales, stock, price, review and discount measures per product and UTC day with facts.
WITH ledger AS (
  SELECT l.id, l.product_id, l.event_time, l.change_type,
         p.stock_quantity + sum(l.quantity_change) OVER (PARTITION BY l.product_id ORDER BY l.event_time, l.id
                                                         ROWS UNBOUNDED PRECEDING) AS stock_after
  FROM shop_inventory_logs l JOIN shop_products p ON p.id = l.product_id
),
it AS (
  SELECT i.*, NOT i.is_cancelled AND o.status IS NOT NULL AND o.status <> 'CANCELLED' AS live
  FROM shop_order_items i LEFT JOIN shop_orders o ON o.id = i.order_id
),
i AS (
  SELECT product_id AS k, date_trunc('day', event_time) AS b,
         sum(quantity) FILTER (WHERE live) AS units,
         sum(quantity) FILTER (WHERE live AND is_refunded) AS refunded,
         sum(subtotal) FILTER (WHERE live) AS gross,
         sum(total_amount) FILTER (WHERE live AND NOT is_refunded) AS net,
         min(unit_price) FILTER (WHERE live) AS minp, max(unit_price) FILTER (WHERE live) AS maxp,
         count(*) FILTER (WHERE live AND discount_amount > 0) AS disc_n,
         sum(discount_amount) FILTER (WHERE live AND discount_amount > 0) AS disc
  FROM it GROUP BY 1, 2
),
r AS (
  SELECT product_id AS k, date_trunc('day', event_time) AS b,
         count(*) FILTER (WHERE status = 'APPROVED') AS n,
         avg(rating) FILTER (WHERE status = 'APPROVED') AS rating,
         count(*) FILTER (WHERE status = 'APPROVED' AND rating = 1) AS one,
         count(*) FILTER (WHERE status = 'APPROVED' AND rating = 5) AS five
  FROM shop_reviews WHERE product_id IS NOT NULL GROUP BY 1, 2
),
mv AS (
  SELECT *, date_trunc('day', event_time) AS b,
         lead(event_time) OVER (PARTITION BY product_id, date_trunc('day', event_time) ORDER BY event_time, id) AS next_t
  FROM ledger
),
m AS (
  SELECT product_id AS k, b, count(*) FILTER (WHERE change_type IN ('PURCHASE', 'TRANSFER_IN')) AS repl,
         min(event_time) AS first_t,
         sum(CASE WHEN stock_after <= 0 THEN epoch_us(coalesce(next_t, b + INTERVAL 1 DAY)) - epoch_us(event_time) ELSE 0 END) AS out_us
  FROM mv GROUP BY 1, 2
),
keys AS (
  SELECT k, b FROM (SELECT k, b FROM i UNION SELECT k, b FROM r UNION SELECT k, b FROM m)
  WHERE k IN (SELECT id FROM shop_products)
),
lv AS (
  SELECT keys.k, keys.b,
         coalesce((SELECT arg_max(l.stock_after, (l.event_time, l.id)) FROM ledger l
                   WHERE l.product_id = keys.k AND l.event_time < keys.b + INTERVAL 1 DAY), p.stock_quantity) AS closing,
         coalesce((SELECT arg_max(l.stock_after, (l.event_time, l.id)) FROM ledger l
                   WHERE l.product_id = keys.k AND l.event_time < keys.b), p.stock_quantity) AS carried
  FROM keys JOIN shop_products p ON p.id = keys.k
)
SELECT keys.k AS product_id, keys.b AS bucket,
       coalesce(trunc(i.units), 0)::INTEGER AS units_sold,
       coalesce(trunc(i.refunded), 0)::INTEGER AS units_refunded,
       coalesce(i.gross, 0)::DOUBLE AS gross_sales,
       coalesce(i.net, 0)::DOUBLE AS net_sales,
       lv.closing::INTEGER AS current_stock_level,
       coalesce(m.repl, 0)::INTEGER AS stock_replenishment_count,
       floor(((CASE WHEN lv.carried <= 0
                    THEN epoch_us(coalesce(m.first_t, keys.b + INTERVAL 1 DAY)) - epoch_us(keys.b) ELSE 0 END)
              + coalesce(m.out_us, 0)) / 60000000)::INTEGER AS time_out_of_stock_minutes,
       coalesce(i.gross / nullif(i.units, 0), 0)::DOUBLE AS avg_selling_price,
       coalesce(i.minp, 0)::DOUBLE AS min_selling_price,
       coalesce(i.maxp, 0)::DOUBLE AS max_selling_price,
       coalesce(r.n, 0)::INTEGER AS reviews_count,
       r.rating::DOUBLE AS avg_rating,
       coalesce(r.one, 0)::INTEGER AS one_star_reviews_count,
       coalesce(r.five, 0)::INTEGER AS five_star_reviews_count,
       coalesce(i.disc_n, 0)::INTEGER AS times_discounted,
       coalesce(i.disc, 0)::DOUBLE AS total_discount_amount,
       0::INTEGER AS cart_additions_count, 0::INTEGER AS cart_removals_count, 0::INTEGER AS page_views
FROM keys
JOIN lv ON lv.k = keys.k AND lv.b = keys.b
LEFT JOIN i ON i.k = keys.k AND i.b = keys.b
LEFT JOIN r ON r.k = keys.k AND r.b = keys.b
LEFT JOIN m ON m.k = keys.k AND m.b = keys.b
