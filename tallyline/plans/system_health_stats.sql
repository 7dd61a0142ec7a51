-- Counts of the six system health types in the first quarter of 2025, with their total.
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
names(event_type) AS (
  SELECT unnest(['SYSTEM_STARTUP', 'SYSTEM_SHUTDOWN', 'MAINTENANCE_STARTED', 'MAINTENANCE_COMPLETED',
                 'DATA_CORRUPTION_DETECTED', 'SYSTEM_ERROR'])
),
counts AS (
  SELECT n.event_type, count(ev.event_id)::BIGINT AS events
  FROM names n LEFT JOIN ev ON ev.event_type = n.event_type
   AND ev.event_time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
  GROUP BY 1
)
SELECT event_type, events, (sum(events) OVER ())::BIGINT AS total_events FROM counts
