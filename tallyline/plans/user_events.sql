-- The timeline, newest first, of the user holding the most landed events.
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
top AS (
  SELECT user_id FROM ev WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY event_time DESC, event_id DESC)::BIGINT AS rank,
       event_id, event_time, event_type, event_metadata
FROM ev WHERE user_id = (SELECT user_id FROM top)
