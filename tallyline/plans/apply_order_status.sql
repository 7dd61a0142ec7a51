-- Order status and stage times after the status changes in the landed log.
WITH ev AS (
  -- The landed event log: usable rows, legacy type names relabelled, one row per event_id.
  SELECT DISTINCT event_id, event_time,
         CASE event_type
           WHEN 'user_account_creation' THEN 'ACCOUNT_CREATED'
           WHEN 'fake_user_account_creation' THEN 'ACCOUNT_CREATED'
           WHEN 'user_delete_account' THEN 'ACCOUNT_DELETED'
           WHEN 'fake_user_delete_account' THEN 'ACCOUNT_DELETED'
           WHEN 'fake_user_deactivate_account' THEN 'ACCOUNT_DEACTIVATED'
           WHEN 'user_shop_create' THEN 'SHOP_CREATED'
           WHEN 'user_shop_delete' THEN 'SHOP_DELETED'
           ELSE event_type END AS event_type,
         event_metadata, caller_entity_id, user_id, extra_data
  FROM global_events
  WHERE event_type IS NOT NULL AND trim(event_type) <> ''
    AND (event_metadata IS NULL
         OR coalesce(CASE WHEN json_valid(event_metadata)
                          THEN json_type(event_metadata) = 'OBJECT' END, false))
),
ch AS (
  SELECT try_cast(json_extract_string(event_metadata, '$.order_id') AS BIGINT) AS order_id, event_time, event_id,
         CASE event_type WHEN 'ORDER_PROCESSING' THEN 'PROCESSING' WHEN 'ORDER_SHIPPED' THEN 'SHIPPED'
                         WHEN 'ORDER_DELIVERED' THEN 'DELIVERED' ELSE 'CANCELLED' END AS status
  FROM ev WHERE event_type IN ('ORDER_PROCESSING', 'ORDER_SHIPPED', 'ORDER_DELIVERED', 'ORDER_CANCELLED')
    AND event_metadata IS NOT NULL
),
last AS (
  SELECT order_id, arg_max(status, (event_time, event_id)) AS status,
         max(event_time) FILTER (WHERE status = 'PROCESSING') AS p,
         max(event_time) FILTER (WHERE status = 'SHIPPED') AS s,
         max(event_time) FILTER (WHERE status = 'DELIVERED') AS d
  FROM ch WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.id AS order_id, coalesce(l.status, o.status) AS status, coalesce(l.p, o.processed_time) AS processed_time,
       coalesce(l.s, o.shipped_time) AS shipped_time, coalesce(l.d, o.delivered_time) AS delivered_time
FROM shop_orders o LEFT JOIN last l ON l.order_id = o.id
