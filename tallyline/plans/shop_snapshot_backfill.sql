-- Daily shop snapshots: every (id, owner) pair folded over its facts up to each day of the log.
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
sfacts AS (
  SELECT * FROM (
    SELECT try_cast(json_extract_string(m, '$.shop_id') AS BIGINT) AS id,
           try_cast(json_extract_string(m, '$.shop_owner_id') AS BIGINT) AS owner,
           json_extract_string(m, '$.shop_name') AS shop_name, t, event_time
    FROM raw WHERE t IN ('SHOP_CREATED', 'SHOP_DELETED') AND m IS NOT NULL
  ) WHERE id IS NOT NULL AND owner IS NOT NULL
),
ssnap AS (
  SELECT d AS snapshot_date, id, owner AS shop_owner_id, max(shop_name) AS shop_name,
         max(event_time) FILTER (WHERE t = 'SHOP_DELETED') IS NULL AS status,
         max(event_time) FILTER (WHERE t = 'SHOP_CREATED') AS created_time,
         max(event_time) FILTER (WHERE t = 'SHOP_DELETED') AS deactivated_time,
         max(event_time) AS event_time,
         strftime(d, '%Y-%m-%d') AS partition_key
  FROM days JOIN sfacts ON CAST(sfacts.event_time AS DATE) <= days.d
  GROUP BY d, id, owner
)
SELECT * FROM ssnap
