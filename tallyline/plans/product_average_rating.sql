-- Per product: approved reviews and their mean rating (null without any).
SELECT p.id AS product_id, count(r.id)::BIGINT AS approved_reviews, avg(r.rating) AS average_rating
FROM shop_products p LEFT JOIN shop_reviews r ON r.product_id = p.id AND r.status = 'APPROVED' GROUP BY p.id
