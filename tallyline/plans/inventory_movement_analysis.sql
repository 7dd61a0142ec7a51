-- Per product: movements, total and mean absolute change, increases and decreases.
SELECT product_id, count(*)::BIGINT AS movements, sum(abs(quantity_change))::BIGINT AS total_change,
       sum(abs(quantity_change)) / count(*) AS mean_change,
       count(*) FILTER (WHERE quantity_change > 0)::BIGINT AS positive,
       count(*) FILTER (WHERE quantity_change < 0)::BIGINT AS negative
FROM shop_inventory_logs GROUP BY product_id
