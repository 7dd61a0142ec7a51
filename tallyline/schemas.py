"""Table schemas and enum value lists.

Every table is read with an explicit schema: nothing is inferred, JSON columns
stay text until an operator parses the keys it needs, ids are 64-bit integers
and every timestamp is UTC.
"""

from __future__ import annotations

TABLE_SCHEMAS: dict[str, str] = {
    "interactions": "id BIGINT, user_id BIGINT, product_id BIGINT, kind STRING, event_time TIMESTAMP",
    "user_payment_methods": (
        "id BIGINT, user_id BIGINT, method_type STRING, status STRING, token STRING, last_four STRING, "
        "expiry_month STRING, expiry_year STRING, card_brand STRING, bank_name STRING, nickname STRING, "
        "is_default BOOLEAN, created_time TIMESTAMP, updated_time TIMESTAMP, last_used_time TIMESTAMP, "
        "event_time TIMESTAMP"),
    "service_requests": "request_id BIGINT, received_time TIMESTAMP, kind STRING, body STRING",
    "shop_review_votes": ("id BIGINT, review_id BIGINT, user_id BIGINT, is_helpful BOOLEAN, "
                          "created_time TIMESTAMP, event_time TIMESTAMP"),
    "global_events": (
        "event_id STRING, event_time TIMESTAMP, event_type STRING, event_metadata STRING, "
        "caller_entity_id BIGINT, user_id BIGINT, extra_data STRING"),
    "shop_products": (
        "id BIGINT, shop_id BIGINT, sku STRING, name STRING, description STRING, category STRING, "
        "status STRING, price DOUBLE, sale_price DOUBLE, cost_price DOUBLE, stock_quantity INT, "
        "low_stock_threshold INT, brand STRING, created_time TIMESTAMP, updated_time TIMESTAMP, "
        "event_time TIMESTAMP, tags STRING"),
    "shop_orders": (
        "id BIGINT, order_number STRING, user_id BIGINT, shop_id BIGINT, status STRING, "
        "subtotal DOUBLE, tax_amount DOUBLE, shipping_amount DOUBLE, discount_amount DOUBLE, "
        "total_amount DOUBLE, shipping_method STRING, shipping_city STRING, shipping_country STRING, "
        "tracking_number STRING, ordered_time TIMESTAMP, processed_time TIMESTAMP, "
        "shipped_time TIMESTAMP, delivered_time TIMESTAMP, event_time TIMESTAMP"),
    "shop_order_items": (
        "id BIGINT, order_id BIGINT, product_id BIGINT, quantity DOUBLE, unit_price DOUBLE, "
        "subtotal DOUBLE, discount_amount DOUBLE, total_amount DOUBLE, is_cancelled BOOLEAN, "
        "is_refunded BOOLEAN, event_time TIMESTAMP, notes STRING"),
    "shop_order_payments": (
        "id BIGINT, user_id BIGINT, order_id BIGINT, shop_id BIGINT, payment_method_id BIGINT, "
        "amount DOUBLE, status STRING, method STRING, is_partial_payment BOOLEAN, "
        "transaction_reference STRING, transaction_fee DOUBLE, initiated_time TIMESTAMP, "
        "completed_time TIMESTAMP, event_time TIMESTAMP, notes STRING"),
    "invoice_payments": (
        "id BIGINT, user_id BIGINT, invoice_id BIGINT, shop_id BIGINT, payment_method_id BIGINT, "
        "amount DOUBLE, status STRING, method STRING, is_partial_payment BOOLEAN, "
        "transaction_reference STRING, transaction_fee DOUBLE, initiated_time TIMESTAMP, "
        "completed_time TIMESTAMP, event_time TIMESTAMP, notes STRING"),
    "invoices": (
        "invoice_id BIGINT, invoice_number STRING, user_id BIGINT, shop_id BIGINT, "
        "invoice_amount DOUBLE, tax_amount DOUBLE, discount_amount DOUBLE, total_amount DOUBLE, "
        "status STRING, payment_terms STRING, payment_term_days INT, issue_date TIMESTAMP, "
        "due_date TIMESTAMP, event_time TIMESTAMP, notes STRING"),
    "shop_inventory_logs": (
        "id BIGINT, shop_id BIGINT, product_id BIGINT, order_id BIGINT, change_type STRING, "
        "quantity_before INT, quantity_change INT, quantity_after INT, unit_cost DOUBLE, "
        "total_cost DOUBLE, reference_number STRING, reason STRING, created_by_user_id BIGINT, "
        "created_time TIMESTAMP, event_time TIMESTAMP"),
    "shop_promotions": (
        "id BIGINT, shop_id BIGINT, name STRING, promotion_type STRING, status STRING, "
        "discount_value DOUBLE, minimum_purchase_amount DOUBLE, maximum_discount_amount DOUBLE, "
        "usage_limit_per_user INT, usage_limit_total INT, current_usage_count INT, "
        "valid_from TIMESTAMP, valid_until TIMESTAMP, applicability STRING, "
        "applicable_product_ids ARRAY<BIGINT>, applicable_categories ARRAY<STRING>, "
        "promo_code STRING, requires_code BOOLEAN, created_time TIMESTAMP, updated_time TIMESTAMP, "
        "event_time TIMESTAMP"),
    "shop_promotion_usages": (
        "id BIGINT, promotion_id BIGINT, user_id BIGINT, order_id BIGINT, discount_amount DOUBLE, "
        "promo_code_used STRING, created_time TIMESTAMP, event_time TIMESTAMP"),
    "shop_reviews": (
        "id BIGINT, user_id BIGINT, shop_id BIGINT, product_id BIGINT, order_id BIGINT, "
        "review_type STRING, status STRING, rating INT, title STRING, content STRING, "
        "helpful_votes INT, not_helpful_votes INT, is_verified_purchase BOOLEAN, "
        "created_time TIMESTAMP, updated_time TIMESTAMP, event_time TIMESTAMP"),
    "request_response_logs": (
        "id STRING, method STRING, url STRING, request_body STRING, response_body STRING, "
        "status_code INT, event_time TIMESTAMP, duration_seconds DOUBLE"),
}

#: Schema of the cleaned event table written by the batch and streaming ingest.
CLEAN_EVENT_COLUMNS = [
    "event_id", "event_time", "event_type", "event_metadata", "caller_entity_id",
    "user_id", "extra_data", "event_date", "partition_key",
]

# Enum value lists, as stored (upper-case names).

# Canonical event types (102 names), in the order the service declares them: accounts, shops,
# products, orders, payments, payment methods, reviews, promotions, inventory, invoices,
# metrics, system, data maintenance, API limits, security and errors.
EVENT_TYPES = [
    "ACCOUNT_CREATED", "ACCOUNT_DELETED", "ACCOUNT_DEACTIVATED", "ACCOUNT_REACTIVATED",
    "USER_LOGIN", "USER_LOGOUT", "PROFILE_UPDATED", "PASSWORD_CHANGED", "EMAIL_CHANGED",
    "SHOP_CREATED", "SHOP_DELETED", "SHOP_UPDATED", "SHOP_DEACTIVATED", "SHOP_REACTIVATED",
    "SHOP_SETTINGS_UPDATED",
    "PRODUCT_CREATED", "PRODUCT_UPDATED", "PRODUCT_DELETED", "PRODUCT_PRICE_CHANGED",
    "PRODUCT_STATUS_CHANGED", "PRODUCT_CATEGORY_CHANGED",
    "ORDER_PLACED", "ORDER_UPDATED", "ORDER_CANCELLED", "ORDER_PROCESSING", "ORDER_SHIPPED",
    "ORDER_DELIVERED", "ORDER_RETURNED", "ORDER_REFUNDED",
    "PAYMENT_INITIATED", "PAYMENT_PROCESSING", "PAYMENT_SUCCEEDED", "PAYMENT_FAILED",
    "PAYMENT_REFUNDED", "PAYMENT_PARTIALLY_REFUNDED", "PAYMENT_DISPUTED", "PAYMENT_DISPUTE_RESOLVED",
    "PAYMENT_METHOD_ADDED", "PAYMENT_METHOD_UPDATED", "PAYMENT_METHOD_REMOVED",
    "PAYMENT_METHOD_EXPIRED", "PAYMENT_METHOD_DEFAULT_CHANGED",
    "REVIEW_POSTED", "REVIEW_UPDATED", "REVIEW_DELETED", "REVIEW_REPORTED", "REVIEW_STATUS_CHANGED",
    "REVIEW_VOTE_ADDED", "REVIEW_VOTE_REMOVED",
    "PROMOTION_CREATED", "PROMOTION_UPDATED", "PROMOTION_ACTIVATED", "PROMOTION_DEACTIVATED",
    "PROMOTION_USED", "PROMOTION_EXPIRED", "PROMOTION_LIMIT_REACHED",
    "INVENTORY_UPDATED", "INVENTORY_LOW", "INVENTORY_OUT", "INVENTORY_RESTOCKED",
    "INVENTORY_ADJUSTED", "INVENTORY_AUDIT",
    "INVOICE_CREATED", "INVOICE_UPDATED", "INVOICE_PAID", "INVOICE_CANCELLED", "INVOICE_OVERDUE",
    "INVOICE_REMINDER_SENT",
    "METRICS_UPDATED", "SHOP_METRICS_UPDATED", "PRODUCT_METRICS_UPDATED",
    "METRICS_ROLLUP_STARTED", "METRICS_ROLLUP_COMPLETED", "METRICS_ROLLUP_FAILED",
    "SYSTEM_STARTUP", "SYSTEM_SHUTDOWN", "MAINTENANCE_STARTED", "MAINTENANCE_COMPLETED",
    "BACKUP_STARTED", "BACKUP_COMPLETED", "RESTORE_STARTED", "RESTORE_COMPLETED",
    "DATA_VALIDATION_STARTED", "DATA_VALIDATION_COMPLETED", "DATA_CORRUPTION_DETECTED",
    "DATA_REPAIR_STARTED", "DATA_REPAIR_COMPLETED",
    "API_RATE_LIMIT_WARNING", "API_RATE_LIMIT_EXCEEDED", "API_THROTTLING_APPLIED",
    "API_KEY_CREATED", "API_KEY_REVOKED",
    "SUSPICIOUS_ACTIVITY", "LOGIN_ATTEMPT_FAILED", "PASSWORD_RESET", "TWO_FACTOR_ENABLED",
    "TWO_FACTOR_DISABLED",
    "ERROR_OCCURRED", "SHOP_ERROR", "PAYMENT_ERROR", "SYSTEM_ERROR", "UNKNOWN_EVENT",
]

# Older event names and the canonical name each one stands for.
LEGACY_EVENT_TYPES = {
    "user_account_creation": "ACCOUNT_CREATED",
    "fake_user_account_creation": "ACCOUNT_CREATED",
    "user_delete_account": "ACCOUNT_DELETED",
    "fake_user_delete_account": "ACCOUNT_DELETED",
    "fake_user_deactivate_account": "ACCOUNT_DEACTIVATED",
    "user_shop_create": "SHOP_CREATED",
    "user_shop_delete": "SHOP_DELETED",
}

# Payment and invoice statuses (11), in declaration order.
PAYMENT_STATUSES = [
    "DRAFT", "PENDING", "PROCESSING", "COMPLETED", "PAID", "PARTIALLY_PAID", "FAILED", "OVERDUE",
    "CANCELLED", "REFUNDED", "PARTIALLY_REFUNDED",
]

# Order statuses (8), in declaration order.
ORDER_STATUSES = [
    "PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED", "REFUNDED", "ON_HOLD", "RETURNED",
]

# Payment terms and the days each adds to the issue date; CUSTOM uses payment_term_days.
PAYMENT_TERM_DAYS = {"IMMEDIATE": 0, "NET_15": 15, "NET_30": 30, "NET_45": 45, "NET_60": 60}
PAYMENT_TERMS = [*PAYMENT_TERM_DAYS, "CUSTOM"]

# Payment methods (5) and shipping methods (5).
PAYMENT_METHODS = ["CREDIT_CARD", "DEBIT_CARD", "BANK_ACCOUNT", "DIGITAL_WALLET", "CRYPTO_WALLET"]
SHIPPING_METHODS = ["STANDARD", "EXPRESS", "OVERNIGHT", "LOCAL_PICKUP", "INTERNATIONAL"]

# Product categories (11) and product statuses (4), in declaration order.
PRODUCT_CATEGORIES = [
    "ELECTRONICS", "CLOTHING", "FOOD", "BOOKS", "HOME", "BEAUTY", "SPORTS", "TOYS", "AUTOMOTIVE",
    "HEALTH", "OTHER",
]
PRODUCT_STATUSES = ["ACTIVE", "INACTIVE", "OUT_OF_STOCK", "DISCONTINUED"]

# Inventory change types (10), in declaration order.
INVENTORY_CHANGE_TYPES = [
    "PURCHASE", "SALE", "RETURN", "ADJUSTMENT", "LOSS", "RECOUNT", "TRANSFER_IN", "TRANSFER_OUT",
    "RESERVATION", "RESERVATION_RELEASE",
]

# Promotion applicability modes (4).
PROMOTION_APPLICABILITY = ["ALL_PRODUCTS", "SPECIFIC_PRODUCTS", "SPECIFIC_CATEGORIES", "MINIMUM_ORDER"]

# Event type families used by the event filters.
ERROR_EVENT_TYPES = ["ERROR_OCCURRED", "SHOP_ERROR", "PAYMENT_ERROR", "SYSTEM_ERROR"]
SECURITY_EVENT_TYPES = [
    "SUSPICIOUS_ACTIVITY", "LOGIN_ATTEMPT_FAILED", "PASSWORD_RESET", "TWO_FACTOR_ENABLED",
    "TWO_FACTOR_DISABLED",
]
SYSTEM_HEALTH_EVENT_TYPES = [
    "SYSTEM_STARTUP", "SYSTEM_SHUTDOWN", "MAINTENANCE_STARTED", "MAINTENANCE_COMPLETED",
    "DATA_CORRUPTION_DETECTED", "SYSTEM_ERROR",
]
ROLLUP_EVENT_TYPES = ["METRICS_ROLLUP_STARTED", "METRICS_ROLLUP_COMPLETED", "METRICS_ROLLUP_FAILED"]

# Upper bounds of the request latency histogram, in seconds (+Inf last).
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   float("inf")]
