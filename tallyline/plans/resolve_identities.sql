-- Closing account and shop events with the missing id, email or owner taken from the earliest creation.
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
acc AS (
  SELECT event_id, event_time, t,
         coalesce(try_cast(json_extract_string(m, '$.user_id') AS BIGINT),
                  try_cast(json_extract_string(m, '$.fake_user_id') AS BIGINT)) AS id,
         json_extract_string(m, '$.email') AS email
  FROM raw WHERE t IN ('ACCOUNT_CREATED', 'ACCOUNT_DELETED', 'ACCOUNT_DEACTIVATED')
),
shp AS (
  SELECT event_id, event_time, t,
         try_cast(json_extract_string(m, '$.shop_id') AS BIGINT) AS shop_id,
         try_cast(json_extract_string(m, '$.shop_owner_id') AS BIGINT) AS owner
  FROM raw WHERE t IN ('SHOP_CREATED', 'SHOP_DELETED')
),
id_by_email AS (
  SELECT email, arg_min_null(id, (event_time, event_id)) AS id FROM acc
  WHERE t = 'ACCOUNT_CREATED' AND email IS NOT NULL GROUP BY email
),
email_by_id AS (
  SELECT id, arg_min_null(email, (event_time, event_id)) AS email FROM acc
  WHERE t = 'ACCOUNT_CREATED' AND id IS NOT NULL GROUP BY id
),
owner_by_shop AS (
  SELECT shop_id, arg_min_null(owner, (event_time, event_id)) AS owner FROM shp
  WHERE t = 'SHOP_CREATED' AND shop_id IS NOT NULL GROUP BY shop_id
),
closing AS (SELECT DISTINCT * FROM acc WHERE t IN ('ACCOUNT_DELETED', 'ACCOUNT_DEACTIVATED')),
accounts AS (
  SELECT c.event_id, c.event_time, c.t AS event_type, coalesce(c.id, ie.id) AS user_id, c.email
  FROM closing c LEFT JOIN id_by_email ie ON ie.email = c.email
)
SELECT a.event_id, a.event_time, a.event_type, a.user_id, coalesce(a.email, ei.email) AS email,
       NULL::BIGINT AS shop_id, NULL::BIGINT AS shop_owner_id
FROM accounts a LEFT JOIN email_by_id ei ON ei.id = a.user_id
UNION ALL
SELECT DISTINCT s.event_id, s.event_time, s.t, NULL::BIGINT, NULL::VARCHAR, s.shop_id, coalesce(s.owner, o.owner)
FROM shp s LEFT JOIN owner_by_shop o ON o.shop_id = s.shop_id
WHERE s.t = 'SHOP_DELETED'
