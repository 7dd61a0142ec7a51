-- The four error types in the landed log, with the payload's message.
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
)
SELECT event_id, event_time, event_type, user_id,
       CASE WHEN event_metadata IS NOT NULL THEN json_extract_string(event_metadata, '$.error_message') END AS error_message
FROM ev
WHERE event_type IN ('ERROR_OCCURRED', 'SHOP_ERROR', 'PAYMENT_ERROR', 'SYSTEM_ERROR')
