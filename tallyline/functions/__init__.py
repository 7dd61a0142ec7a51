"""Column helpers: JSON payloads, time buckets, text, ids and safe arithmetic."""

from tallyline.functions.json import (
    is_json_object, merge_payload, parse_payload, payload, payload_has, payload_id, payload_key,
)
from tallyline.functions.math import cents, has_item, money_sum, percent, safe_ratio
from tallyline.functions.text import (
    as_uuid, endpoint_name, invoice_month, invoice_number, invoice_sequence, new_id,
    normalize_event_type,
)
from tallyline.functions.time import bucket, bucket_end, grain_unit, parse_event_time, partition_key

__all__ = [
    "as_uuid", "bucket", "bucket_end", "cents", "endpoint_name", "grain_unit", "has_item",
    "invoice_month", "invoice_number", "invoice_sequence", "is_json_object", "merge_payload",
    "money_sum", "new_id", "normalize_event_type", "parse_event_time", "parse_payload",
    "partition_key", "payload", "payload_has", "payload_id", "payload_key", "percent", "safe_ratio",
]
