-- Open shops of closed users, closed at the instant their owner closes.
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
closes AS (
  SELECT try_cast(json_extract_string(event_metadata, '$.user_id') AS BIGINT) AS owner_id, min(event_time) AS closed_time
  FROM ev WHERE event_type = 'ACCOUNT_DELETED' AND event_metadata IS NOT NULL
  GROUP BY 1 HAVING owner_id IS NOT NULL
),
s AS (
  SELECT event_id, event_time, event_type,
         try_cast(json_extract_string(event_metadata, '$.shop_id') AS BIGINT) AS shop_id,
         try_cast(json_extract_string(event_metadata, '$.shop_owner_id') AS BIGINT) AS owner
  FROM ev WHERE event_type IN ('SHOP_CREATED', 'SHOP_DELETED') AND event_metadata IS NOT NULL
),
opened AS (
  SELECT shop_id, min(event_time) AS opened, arg_min(owner, (event_time, event_id)) AS owner_id
  FROM s WHERE event_type = 'SHOP_CREATED' AND shop_id IS NOT NULL GROUP BY shop_id
),
deleted AS (SELECT shop_id, min(event_time) AS first_deleted FROM s WHERE event_type = 'SHOP_DELETED' GROUP BY shop_id)
SELECT o.shop_id, o.owner_id, c.closed_time
FROM opened o JOIN closes c ON c.owner_id = o.owner_id
LEFT JOIN deleted d ON d.shop_id = o.shop_id
WHERE o.opened < c.closed_time AND (d.first_deleted IS NULL OR d.first_deleted > c.closed_time)
