-- Per promotion: uses, total and average discount, distinct users.
SELECT p.id AS promotion_id, count(u.id)::BIGINT AS uses, coalesce(sum(u.discount_amount), 0) AS total_discount,
       coalesce(sum(u.discount_amount) / nullif(count(u.id), 0), 0) AS average_discount,
       count(DISTINCT u.user_id)::BIGINT AS users
FROM shop_promotions p LEFT JOIN shop_promotion_usages u ON u.promotion_id = p.id GROUP BY p.id
