-- Products of its shop that each promotion applies to.
SELECT pr.id AS promotion_id, p.id AS product_id
FROM shop_promotions pr JOIN shop_products p ON p.shop_id = pr.shop_id
WHERE pr.applicability IN ('ALL_PRODUCTS', 'MINIMUM_ORDER')
   OR (pr.applicability = 'SPECIFIC_PRODUCTS' AND coalesce(list_contains(pr.applicable_product_ids, p.id), false))
   OR (pr.applicability = 'SPECIFIC_CATEGORIES' AND coalesce(list_contains(pr.applicable_categories, p.category), false))
