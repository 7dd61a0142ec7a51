-- Whether each recorded use was within its promotion's per-user limit.
SELECT u.id AS usage_id,
       (count(*) OVER (PARTITION BY u.promotion_id, u.user_id ORDER BY u.created_time, u.id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::BIGINT AS prior,
       CASE WHEN p.id IS NULL THEN false
            WHEN coalesce(p.usage_limit_per_user, 0) = 0 THEN true
            ELSE count(*) OVER (PARTITION BY u.promotion_id, u.user_id ORDER BY u.created_time, u.id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < p.usage_limit_per_user END AS eligible
FROM shop_promotion_usages u LEFT JOIN shop_promotions p ON p.id = u.promotion_id
