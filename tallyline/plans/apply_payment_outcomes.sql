-- Latest gateway outcome applied to each order payment that has one.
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
oc AS (
  SELECT try_cast(json_extract_string(event_metadata, '$.payment_id') AS BIGINT) AS payment_id, event_time, event_id,
         event_type = 'PAYMENT_SUCCEEDED' AS ok
  FROM ev WHERE event_type IN ('PAYMENT_SUCCEEDED', 'PAYMENT_FAILED') AND event_metadata IS NOT NULL
),
last AS (
  SELECT payment_id, arg_max(ok, (event_time, event_id)) AS ok, arg_max(event_time, (event_time, event_id)) AS t
  FROM oc WHERE payment_id IN (SELECT id FROM shop_order_payments) GROUP BY payment_id
)
SELECT payment_id, CASE WHEN ok THEN 'COMPLETED' ELSE 'FAILED' END AS status,
       CASE WHEN ok THEN t END AS completed_time, CASE WHEN ok THEN NULL ELSE 'payment failed' END AS note
FROM last
