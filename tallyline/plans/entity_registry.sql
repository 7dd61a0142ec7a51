-- Every user and shop with its first creation, latest deactivation and latest reactivation.
WITH raw AS (
  -- Every row of the log with legacy type names relabelled and the payload kept only when it is a JSON object.
  SELECT CASE event_type
           WHEN 'user_account_creation' THEN 'ACCOUNT_CREATED'
           WHEN 'fake_user_account_creation' THEN 'ACCOUNT_CREATED'
           WHEN 'user_delete_account' THEN 'ACCOUNT_DELETED'
           WHEN 'fake_user_delete_account' THEN 'ACCOUNT_DELETED'
           WHEN 'fake_user_deactivate_account' THEN 'ACCOUNT_DEACTIVATED'
           WHEN 'user_shop_create' THEN 'SHOP_CREATED'
           WHEN 'user_shop_delete' THEN 'SHOP_DELETED'
           ELSE event_type END AS t,
         CASE WHEN json_valid(event_metadata) AND json_type(event_metadata::JSON) = 'OBJECT'
              THEN event_metadata END AS m,
         event_id, event_time
  FROM global_events
),
days AS (
  SELECT CAST(unnest(range(min(CAST(event_time AS DATE)), max(CAST(event_time AS DATE)) + 1, INTERVAL 1 DAY)) AS DATE) AS d
  FROM global_events
),
u AS (
  SELECT 'USER' AS entity_type,
         coalesce(try_cast(json_extract_string(m, '$.user_id') AS BIGINT),
                  try_cast(json_extract_string(m, '$.fake_user_id') AS BIGINT)) AS entity_id, t, event_time
  FROM raw WHERE t IN ('ACCOUNT_CREATED', 'ACCOUNT_DELETED', 'ACCOUNT_DEACTIVATED', 'ACCOUNT_REACTIVATED')
),
s AS (
  SELECT 'SHOP', try_cast(json_extract_string(m, '$.shop_id') AS BIGINT), t, event_time
  FROM raw WHERE t IN ('SHOP_CREATED', 'SHOP_DELETED', 'SHOP_DEACTIVATED', 'SHOP_REACTIVATED')
),
b AS (SELECT * FROM u UNION ALL SELECT * FROM s)
SELECT entity_type, entity_id,
       min(event_time) FILTER (WHERE t IN ('ACCOUNT_CREATED', 'SHOP_CREATED')) AS created_time,
       max(event_time) FILTER (WHERE t IN ('ACCOUNT_DELETED', 'ACCOUNT_DEACTIVATED', 'SHOP_DELETED', 'SHOP_DEACTIVATED')) AS deactivated_time,
       max(event_time) FILTER (WHERE t IN ('ACCOUNT_REACTIVATED', 'SHOP_REACTIVATED')) AS reactivated_time
FROM b WHERE entity_id IS NOT NULL GROUP BY entity_type, entity_id
