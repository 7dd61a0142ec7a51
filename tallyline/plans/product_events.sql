-- The timeline, newest first, of the product named in the most payloads.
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
keyed AS (
  SELECT *, CASE WHEN event_metadata IS NOT NULL THEN json_extract_string(event_metadata, '$.product_id') END AS k
  FROM ev
),
top AS (
  SELECT try_cast(k AS BIGINT) AS id FROM keyed WHERE try_cast(k AS BIGINT) IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, id LIMIT 1
)
SELECT row_number() OVER (ORDER BY event_time DESC, event_id DESC)::BIGINT AS rank,
       event_id, event_time, event_type, event_metadata
FROM keyed WHERE k = CAST((SELECT id FROM top) AS VARCHAR)
