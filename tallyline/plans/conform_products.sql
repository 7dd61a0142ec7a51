-- Product rows failing a required-field, enum or length check, one row per failed check.
SELECT id, failed_check FROM (
  SELECT id, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN shop_id IS NULL THEN 'shop_id' END,
    CASE WHEN sku IS NULL OR length(sku) > 50 THEN 'sku' END,
    CASE WHEN name IS NULL OR length(name) > 255 THEN 'name' END,
    CASE WHEN category IS NULL OR category NOT IN ('ELECTRONICS', 'CLOTHING', 'FOOD', 'BOOKS', 'HOME', 'BEAUTY',
                                                   'SPORTS', 'TOYS', 'AUTOMOTIVE', 'HEALTH', 'OTHER') THEN 'category' END,
    CASE WHEN status IS NULL OR status NOT IN ('ACTIVE', 'INACTIVE', 'OUT_OF_STOCK', 'DISCONTINUED') THEN 'status' END,
    CASE WHEN price IS NULL THEN 'price' END, CASE WHEN stock_quantity IS NULL THEN 'stock_quantity' END,
    CASE WHEN created_time IS NULL THEN 'created_time' END, CASE WHEN updated_time IS NULL THEN 'updated_time' END,
    CASE WHEN length(description) > 1000 THEN 'description' END]) AS failed_check
  FROM shop_products)
WHERE failed_check IS NOT NULL
