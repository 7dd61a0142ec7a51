-- Active users of 2025-02-01: the previous day's active ids plus that day's creations less its closures.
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
ufacts AS (
  SELECT * FROM (
    SELECT coalesce(try_cast(json_extract_string(m, '$.user_id') AS BIGINT),
                    try_cast(json_extract_string(m, '$.fake_user_id') AS BIGINT)) AS id,
           json_extract_string(m, '$.email') AS email, t, event_time
    FROM raw WHERE t IN ('ACCOUNT_CREATED', 'ACCOUNT_DELETED') AND m IS NOT NULL
  ) WHERE id IS NOT NULL AND email IS NOT NULL
),
usnap AS (
  SELECT d AS snapshot_date, id, email,
         max(event_time) FILTER (WHERE t = 'ACCOUNT_DELETED') IS NULL AS status,
         max(event_time) FILTER (WHERE t = 'ACCOUNT_CREATED') AS created_time,
         max(event_time) FILTER (WHERE t = 'ACCOUNT_DELETED') AS deactivated_time,
         max(event_time) AS event_time,
         strftime(d, '%Y-%m-%d') AS partition_key
  FROM days JOIN ufacts ON CAST(ufacts.event_time AS DATE) <= days.d
  GROUP BY d, id, email
),
prev AS (SELECT DISTINCT id FROM usnap WHERE snapshot_date = DATE '2025-01-31' AND status),
created AS (SELECT DISTINCT id FROM ufacts WHERE t = 'ACCOUNT_CREATED' AND CAST(event_time AS DATE) = DATE '2025-02-01'),
closed AS (SELECT DISTINCT id FROM ufacts WHERE t = 'ACCOUNT_DELETED' AND CAST(event_time AS DATE) = DATE '2025-02-01')
SELECT id FROM (SELECT id FROM prev UNION SELECT id FROM created) WHERE id NOT IN (SELECT id FROM closed)
