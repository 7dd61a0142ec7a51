-- Runs of days that each user spent in one journey stage.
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
),
u AS (SELECT id, snapshot_date AS d, bool_or(status) AS active FROM usnap GROUP BY id, snapshot_date),
s AS (SELECT shop_owner_id AS id, snapshot_date AS d, bool_or(status) AS active FROM ssnap GROUP BY shop_owner_id, snapshot_date),
paying AS (
  SELECT user_id AS id, min(CAST(completed_time AS DATE)) AS d FROM invoice_payments
  WHERE status = 'COMPLETED' AND completed_time IS NOT NULL GROUP BY user_id
),
late AS (
  SELECT DISTINCT i.user_id AS id, days.d
  FROM invoices i JOIN days ON i.due_date < CAST(days.d + 1 AS TIMESTAMPTZ)
  WHERE i.status NOT IN ('CANCELLED', 'REFUNDED') AND coalesce((
    SELECT sum(CAST(p.amount AS DECIMAL(18, 2))) FROM invoice_payments p
    WHERE p.invoice_id = i.invoice_id AND p.status = 'COMPLETED' AND p.completed_time < CAST(days.d + 1 AS TIMESTAMPTZ)), 0)
    <= least(0, CAST(i.total_amount AS DECIMAL(18, 2)) - 0.01)
),
staged AS (
  SELECT u.id AS user_id, u.d, CASE WHEN NOT u.active OR late.id IS NOT NULL OR NOT coalesce(s.active, true) THEN 'Churn'
                                    WHEN paying.id IS NOT NULL THEN 'Customer' WHEN s.id IS NOT NULL THEN 'Prospect' ELSE 'Lead' END AS stage
  FROM u LEFT JOIN s ON s.id = u.id AND s.d = u.d LEFT JOIN late ON late.id = u.id AND late.d = u.d
  LEFT JOIN paying ON paying.id = u.id AND paying.d <= u.d
),
runs AS (
  SELECT *, lag(stage) OVER (PARTITION BY user_id ORDER BY d) AS previous_stage FROM staged
),
starts AS (SELECT * FROM runs WHERE previous_stage IS NULL OR previous_stage <> stage)
SELECT user_id, d AS first_day,
       CAST(coalesce(lead(d) OVER (PARTITION BY user_id ORDER BY d) - 1, (SELECT max(d) FROM days)) AS DATE) AS last_day, stage, previous_stage
FROM starts
