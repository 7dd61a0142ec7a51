-- Marketplace payment success rate, new customers and inventory turnover per order date.
WITH ledger AS (
  SELECT l.id, l.product_id, l.event_time, l.change_type,
         p.stock_quantity + sum(l.quantity_change) OVER (PARTITION BY l.product_id ORDER BY l.event_time, l.id
                                                         ROWS UNBOUNDED PRECEDING) AS stock_after
  FROM shop_inventory_logs l JOIN shop_products p ON p.id = l.product_id
),
days AS (
  SELECT CAST(unnest(range(min(CAST(ordered_time AS DATE)), max(CAST(ordered_time AS DATE)) + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM shop_orders
),
pays AS (
  SELECT CAST(initiated_time AS DATE) AS day, count(*) FILTER (WHERE status = 'COMPLETED') AS ok,
         count(*) FILTER (WHERE status = 'FAILED') AS fail
  FROM (SELECT initiated_time, status FROM shop_order_payments UNION ALL SELECT initiated_time, status FROM invoice_payments)
  GROUP BY 1
),
firsts AS (
  SELECT CAST(first AS DATE) AS day, count(*) AS n FROM (SELECT user_id, min(ordered_time) AS first FROM shop_orders GROUP BY 1) GROUP BY 1
),
cogs AS (
  SELECT CAST(l.event_time AS DATE) AS day, sum(abs(l.quantity_change) * coalesce(p.cost_price, 0)) AS c
  FROM shop_inventory_logs l LEFT JOIN shop_products p ON p.id = l.product_id
  WHERE l.change_type = 'SALE' GROUP BY 1
),
daily_close AS (
  SELECT product_id, CAST(event_time AS DATE) AS d, arg_max(stock_after, (event_time, id)) AS s FROM ledger GROUP BY 1, 2
),
value AS (
  SELECT days.day, sum(greatest(coalesce((SELECT arg_max(c.s, c.d) FROM daily_close c WHERE c.product_id = p.id AND c.d <= days.day),
                                         p.stock_quantity), 0) * coalesce(p.cost_price, 0)) AS v
  FROM days, shop_products p GROUP BY days.day
)
SELECT days.day,
       CASE WHEN coalesce(pays.ok, 0) + coalesce(pays.fail, 0) > 0 THEN pays.ok / (pays.ok + pays.fail) END::DOUBLE AS payment_success_rate,
       coalesce(firsts.n, 0)::BIGINT AS new_customers,
       CASE WHEN value.v <> 0 THEN coalesce(cogs.c, 0) / value.v END::DOUBLE AS inventory_turnover
FROM days
LEFT JOIN pays ON pays.day = days.day
LEFT JOIN firsts ON firsts.day = days.day
LEFT JOIN cogs ON cogs.day = days.day
LEFT JOIN value ON value.day = days.day
