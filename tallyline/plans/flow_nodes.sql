-- The lifecycle flow edges with labels numbered by first appearance.
WITH edges AS (WITH ev AS (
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
              THEN event_metadata END AS m
  FROM global_events
  WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
),
acc AS (
  SELECT coalesce(try_cast(json_extract_string(m, '$.user_id') AS BIGINT),
                  try_cast(json_extract_string(m, '$.fake_user_id') AS BIGINT)) AS u,
         t = 'ACCOUNT_DELETED' AS del
  FROM ev WHERE t IN ('ACCOUNT_CREATED', 'ACCOUNT_DELETED')
),
sh AS (
  SELECT try_cast(json_extract_string(m, '$.shop_id') AS BIGINT) AS s,
         try_cast(json_extract_string(m, '$.shop_owner_id') AS BIGINT) AS u,
         t = 'SHOP_DELETED' AS del
  FROM ev WHERE t IN ('SHOP_CREATED', 'SHOP_DELETED')
),
users AS (
  SELECT u, bool_or(del) AS del
  FROM (SELECT u, del FROM acc UNION ALL SELECT u, false FROM sh) x GROUP BY u
),
pairs AS (SELECT s, u, bool_or(del) AS del FROM sh GROUP BY s, u),
owners AS (SELECT DISTINCT u, true AS has_shop FROM pairs)
SELECT 'Users' AS source,
       CASE WHEN o.has_shop THEN 'Shops' WHEN users.del THEN 'Deleted' ELSE 'Active' END AS target,
       count(DISTINCT users.u)::BIGINT AS value
FROM users LEFT JOIN owners o ON users.u IS NOT DISTINCT FROM o.u
GROUP BY 2
UNION ALL
SELECT 'Shops', CASE WHEN del THEN 'Deleted' ELSE 'Active' END, count(DISTINCT s)::BIGINT
FROM pairs GROUP BY 2),
ordered AS (
  SELECT *, CASE WHEN source = 'Users' AND target = 'Shops' THEN 0 WHEN source = 'Users' AND target = 'Active' THEN 1
                 WHEN source = 'Users' AND target = 'Deleted' THEN 2 WHEN source = 'Shops' AND target = 'Active' THEN 3
                 ELSE 4 END AS k
  FROM edges
),
labels AS (
  SELECT label, min(pos) AS first FROM (
    SELECT source AS label, 2 * k AS pos FROM ordered UNION ALL SELECT target, 2 * k + 1 FROM ordered) GROUP BY label
),
idx AS (SELECT label, (row_number() OVER (ORDER BY first) - 1)::INTEGER AS i FROM labels)
SELECT o.source, o.target, si.i AS source_index, ti.i AS target_index, o.value
FROM ordered o JOIN idx si ON si.label = o.source JOIN idx ti ON ti.label = o.target
