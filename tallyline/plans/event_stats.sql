-- Events per canonical type in the first quarter of 2025, every enum name present, with totals.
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
kept AS (
  SELECT * FROM ev
  WHERE event_time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
),
names(event_type) AS (
  SELECT unnest(['ACCOUNT_CREATED', 'ACCOUNT_DELETED', 'ACCOUNT_DEACTIVATED', 'ACCOUNT_REACTIVATED',
    'USER_LOGIN', 'USER_LOGOUT', 'PROFILE_UPDATED', 'PASSWORD_CHANGED', 'EMAIL_CHANGED',
    'SHOP_CREATED', 'SHOP_DELETED', 'SHOP_UPDATED', 'SHOP_DEACTIVATED', 'SHOP_REACTIVATED',
    'SHOP_SETTINGS_UPDATED', 'PRODUCT_CREATED', 'PRODUCT_UPDATED', 'PRODUCT_DELETED',
    'PRODUCT_PRICE_CHANGED', 'PRODUCT_STATUS_CHANGED', 'PRODUCT_CATEGORY_CHANGED',
    'ORDER_PLACED', 'ORDER_UPDATED', 'ORDER_CANCELLED', 'ORDER_PROCESSING', 'ORDER_SHIPPED',
    'ORDER_DELIVERED', 'ORDER_RETURNED', 'ORDER_REFUNDED', 'PAYMENT_INITIATED',
    'PAYMENT_PROCESSING', 'PAYMENT_SUCCEEDED', 'PAYMENT_FAILED', 'PAYMENT_REFUNDED',
    'PAYMENT_PARTIALLY_REFUNDED', 'PAYMENT_DISPUTED', 'PAYMENT_DISPUTE_RESOLVED',
    'PAYMENT_METHOD_ADDED', 'PAYMENT_METHOD_UPDATED', 'PAYMENT_METHOD_REMOVED',
    'PAYMENT_METHOD_EXPIRED', 'PAYMENT_METHOD_DEFAULT_CHANGED', 'REVIEW_POSTED', 'REVIEW_UPDATED',
    'REVIEW_DELETED', 'REVIEW_REPORTED', 'REVIEW_STATUS_CHANGED', 'REVIEW_VOTE_ADDED',
    'REVIEW_VOTE_REMOVED', 'PROMOTION_CREATED', 'PROMOTION_UPDATED', 'PROMOTION_ACTIVATED',
    'PROMOTION_DEACTIVATED', 'PROMOTION_USED', 'PROMOTION_EXPIRED', 'PROMOTION_LIMIT_REACHED',
    'INVENTORY_UPDATED', 'INVENTORY_LOW', 'INVENTORY_OUT', 'INVENTORY_RESTOCKED',
    'INVENTORY_ADJUSTED', 'INVENTORY_AUDIT', 'INVOICE_CREATED', 'INVOICE_UPDATED', 'INVOICE_PAID',
    'INVOICE_CANCELLED', 'INVOICE_OVERDUE', 'INVOICE_REMINDER_SENT', 'METRICS_UPDATED',
    'SHOP_METRICS_UPDATED', 'PRODUCT_METRICS_UPDATED', 'METRICS_ROLLUP_STARTED',
    'METRICS_ROLLUP_COMPLETED', 'METRICS_ROLLUP_FAILED', 'SYSTEM_STARTUP', 'SYSTEM_SHUTDOWN',
    'MAINTENANCE_STARTED', 'MAINTENANCE_COMPLETED', 'BACKUP_STARTED', 'BACKUP_COMPLETED',
    'RESTORE_STARTED', 'RESTORE_COMPLETED', 'DATA_VALIDATION_STARTED', 'DATA_VALIDATION_COMPLETED',
    'DATA_CORRUPTION_DETECTED', 'DATA_REPAIR_STARTED', 'DATA_REPAIR_COMPLETED',
    'API_RATE_LIMIT_WARNING', 'API_RATE_LIMIT_EXCEEDED', 'API_THROTTLING_APPLIED',
    'API_KEY_CREATED', 'API_KEY_REVOKED', 'SUSPICIOUS_ACTIVITY', 'LOGIN_ATTEMPT_FAILED',
    'PASSWORD_RESET', 'TWO_FACTOR_ENABLED', 'TWO_FACTOR_DISABLED', 'ERROR_OCCURRED', 'SHOP_ERROR',
    'PAYMENT_ERROR', 'SYSTEM_ERROR', 'UNKNOWN_EVENT'])
),
types AS (SELECT event_type FROM names UNION SELECT DISTINCT event_type FROM kept),
per_type AS (SELECT event_type, count(*) AS n FROM kept GROUP BY 1)
SELECT t.event_type, coalesce(p.n, 0)::BIGINT AS events,
       (SELECT count(*) FROM kept)::BIGINT AS total_events,
       (SELECT count(DISTINCT user_id) FROM kept)::BIGINT AS unique_users
FROM types t LEFT JOIN per_type p USING (event_type)
