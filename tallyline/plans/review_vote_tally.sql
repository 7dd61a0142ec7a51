-- Votes not yet counted are added to each review's stored counters.
SELECT r.id AS review_id,
       CAST(r.helpful_votes + count(v.id) FILTER (WHERE v.is_helpful) AS INTEGER) AS helpful_votes,
       CAST(r.not_helpful_votes + count(v.id) FILTER (WHERE NOT v.is_helpful) AS INTEGER) AS not_helpful_votes
FROM shop_reviews r LEFT JOIN shop_review_votes v ON v.review_id = r.id
GROUP BY r.id, r.helpful_votes, r.not_helpful_votes
