-- What users without an active row on the last snapshot day left open, invoices as of 2025-04-01 00:00 UTC.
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
lastu AS (SELECT * FROM usnap WHERE snapshot_date = (SELECT max(d) FROM days)),
lasts AS (SELECT * FROM ssnap WHERE snapshot_date = (SELECT max(d) FROM days)),
paid AS (
  SELECT invoice_id, sum(CAST(amount AS DECIMAL(18, 2))) AS paid FROM invoice_payments
  WHERE status = 'COMPLETED' GROUP BY invoice_id
),
st AS (
  SELECT i.invoice_id, i.user_id, CAST(coalesce(p.paid, 0) AS DOUBLE) AS paid,
         CASE WHEN i.status IN ('CANCELLED', 'REFUNDED') THEN i.status
              WHEN CAST(coalesce(p.paid, 0) AS DOUBLE) >= i.total_amount THEN 'PAID'
              WHEN coalesce(p.paid, 0) > 0 THEN 'PARTIALLY_PAID'
              WHEN TIMESTAMPTZ '2025-04-01 00:00:00+00' > i.due_date THEN 'OVERDUE'
              ELSE i.status END AS status
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.invoice_id
),
closed AS (SELECT id, max(deactivated_time) AS closed_time FROM lastu GROUP BY id HAVING NOT bool_or(status)),
items AS (
  SELECT DISTINCT shop_owner_id AS user_id, 'SHOP' AS kind, id AS item_id FROM lasts WHERE status
  UNION ALL SELECT user_id, 'PAYMENT_METHOD', id FROM user_payment_methods WHERE status = 'ACTIVE'
  UNION ALL SELECT user_id, 'ORDER', id FROM shop_orders WHERE status IN ('PENDING', 'PROCESSING', 'SHIPPED', 'ON_HOLD')
  UNION ALL SELECT user_id, 'INVOICE', invoice_id FROM st WHERE status NOT IN ('PAID', 'CANCELLED', 'REFUNDED')
)
SELECT i.user_id, i.kind, i.item_id, c.closed_time FROM items i JOIN closed c ON c.id = i.user_id
