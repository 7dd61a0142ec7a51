-- Helpful votes as a percentage of all votes on each review.
SELECT id AS review_id,
       coalesce(100.0 * helpful_votes / nullif(helpful_votes + not_helpful_votes, 0), 0)::DOUBLE AS helpfulness
FROM shop_reviews
