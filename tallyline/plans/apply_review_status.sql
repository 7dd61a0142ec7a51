-- Review status after the moderation changes in the landed log.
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
ch AS (
  SELECT try_cast(json_extract_string(event_metadata, '$.review_id') AS BIGINT) AS review_id,
         json_extract_string(event_metadata, '$.status') AS status, event_time, event_id
  FROM ev WHERE event_type = 'REVIEW_STATUS_CHANGED' AND event_metadata IS NOT NULL
),
last AS (
  SELECT review_id, arg_max(status, (event_time, event_id)) AS status, max(event_time) AS t
  FROM ch WHERE review_id IS NOT NULL GROUP BY review_id
)
SELECT r.id AS review_id, coalesce(l.status, r.status) AS status, coalesce(l.t, r.updated_time) AS updated_time
FROM shop_reviews r LEFT JOIN last l ON l.review_id = r.id
