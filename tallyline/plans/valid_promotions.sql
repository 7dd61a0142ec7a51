-- Promotions usable at 2025-03-01 00:00 UTC.
SELECT id AS promotion_id, shop_id FROM shop_promotions
WHERE status = 'ACTIVE' AND valid_from <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND TIMESTAMPTZ '2025-03-01 00:00:00+00' <= valid_until
  AND (coalesce(usage_limit_total, 0) = 0 OR current_usage_count < usage_limit_total)
