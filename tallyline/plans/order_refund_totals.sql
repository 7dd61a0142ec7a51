-- Refunded payments per order, shop and day; only full refunds have a known amount.
SELECT order_id, shop_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE status = 'REFUNDED') AS full_refunds,
       count(*) FILTER (WHERE status = 'PARTIALLY_REFUNDED') AS partial_refunds,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE status = 'REFUNDED'), 0) AS DOUBLE)
         AS refunded_amount
FROM shop_order_payments WHERE status IN ('REFUNDED', 'PARTIALLY_REFUNDED')
GROUP BY ALL
