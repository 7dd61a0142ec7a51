-- Per shop: cost totals over the movements that carry a unit cost.
SELECT shop_id, count(unit_cost)::BIGINT AS costed_rows,
       coalesce(sum(coalesce(total_cost, 0)) FILTER (WHERE unit_cost IS NOT NULL), 0) AS total_cost,
       coalesce(avg(unit_cost), 0) AS avg_unit_cost,
       coalesce(sum(abs(quantity_change)) FILTER (WHERE unit_cost IS NOT NULL), 0)::BIGINT AS total_units
FROM shop_inventory_logs GROUP BY shop_id
