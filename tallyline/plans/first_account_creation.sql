-- The earliest creation event of every account id in the landed log.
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
c AS (
  SELECT event_id, event_time,
         coalesce(try_cast(json_extract_string(event_metadata, '$.user_id') AS BIGINT),
                  try_cast(json_extract_string(event_metadata, '$.fake_user_id') AS BIGINT)) AS user_id,
         json_extract_string(event_metadata, '$.email') AS email
  FROM ev WHERE event_type = 'ACCOUNT_CREATED' AND event_metadata IS NOT NULL
)
SELECT user_id, arg_min(event_id, (event_time, event_id)) AS event_id, min(event_time) AS event_time,
       arg_min(email, (event_time, event_id)) AS email
FROM c WHERE user_id IS NOT NULL GROUP BY user_id
