-- Rollup runs per payload metric type: all, completed, failed and started events.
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
)
SELECT CASE WHEN event_metadata IS NOT NULL THEN json_extract_string(event_metadata, '$.metric_type') END AS metric_type,
       count(*)::BIGINT AS total_rollups,
       count(*) FILTER (WHERE event_type = 'METRICS_ROLLUP_COMPLETED')::BIGINT AS successful_rollups,
       count(*) FILTER (WHERE event_type = 'METRICS_ROLLUP_FAILED')::BIGINT AS failed_rollups,
       count(*) FILTER (WHERE event_type = 'METRICS_ROLLUP_STARTED')::BIGINT AS in_progress_rollups
FROM ev
WHERE event_type IN ('METRICS_ROLLUP_STARTED', 'METRICS_ROLLUP_COMPLETED', 'METRICS_ROLLUP_FAILED')
GROUP BY 1
