-- Approved reviews of the latest month with reviews, and how many other readers found each helpful since.
WITH span AS (SELECT date_trunc('month', max(event_time)) AS lo, max(event_time) AS hi FROM shop_reviews)
SELECT r.id AS review_id, r.shop_id, r.product_id, r.rating, count(DISTINCT v.user_id) AS helpful_readers
FROM shop_reviews r JOIN shop_review_votes v ON v.review_id = r.id AND v.is_helpful AND v.user_id <> r.user_id
WHERE r.status = 'APPROVED' AND r.event_time BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)
  AND v.event_time >= (SELECT lo FROM span)
GROUP BY r.id, r.shop_id, r.product_id, r.rating
