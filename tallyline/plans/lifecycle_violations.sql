-- Impossible lifecycle sequences in the landed log.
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
a AS (
  SELECT event_id, event_time, event_type,
         coalesce(try_cast(json_extract_string(event_metadata, '$.user_id') AS BIGINT),
                  try_cast(json_extract_string(event_metadata, '$.fake_user_id') AS BIGINT)) AS id
  FROM ev WHERE event_type IN ('ACCOUNT_CREATED', 'ACCOUNT_DELETED')
),
s AS (
  SELECT event_id, event_time, event_type,
         try_cast(json_extract_string(event_metadata, '$.shop_id') AS BIGINT) AS shop_id,
         try_cast(json_extract_string(event_metadata, '$.shop_owner_id') AS BIGINT) AS owner
  FROM ev WHERE event_type IN ('SHOP_CREATED', 'SHOP_DELETED')
),
life AS (
  SELECT id, min(event_time) FILTER (WHERE event_type = 'ACCOUNT_CREATED') AS born,
         min(event_time) FILTER (WHERE event_type = 'ACCOUNT_DELETED') AS closed
  FROM a WHERE id IS NOT NULL GROUP BY id
),
shop_born AS (SELECT shop_id, min(event_time) AS born FROM s WHERE event_type = 'SHOP_CREATED' AND shop_id IS NOT NULL GROUP BY shop_id),
found AS (
  SELECT s.event_id, 'shop_before_owner' AS kind, s.event_time FROM s LEFT JOIN life l ON l.id = s.owner
  WHERE s.event_type = 'SHOP_CREATED' AND NOT coalesce(l.born < s.event_time, false)
  UNION ALL
  SELECT s.event_id, 'closed_owner', s.event_time FROM s JOIN life l ON l.id = s.owner
  WHERE s.event_type = 'SHOP_CREATED' AND s.event_time >= l.closed
  UNION ALL
  SELECT a.event_id, 'closed_before_created', a.event_time FROM a LEFT JOIN life l ON l.id = a.id
  WHERE a.event_type = 'ACCOUNT_DELETED' AND NOT coalesce(l.born < a.event_time, false)
  UNION ALL
  SELECT s.event_id, 'closed_before_created', s.event_time FROM s LEFT JOIN shop_born b ON b.shop_id = s.shop_id
  WHERE s.event_type = 'SHOP_DELETED' AND NOT coalesce(b.born < s.event_time, false)
  UNION ALL
  SELECT event_id, 'second_closure', event_time FROM (
    SELECT event_id, event_time, row_number() OVER (PARTITION BY shop_id ORDER BY event_time, event_id) AS n
    FROM s WHERE event_type = 'SHOP_DELETED' AND shop_id IS NOT NULL) WHERE n > 1
)
SELECT DISTINCT event_id, kind, event_time FROM found
