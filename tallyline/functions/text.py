"""String helpers: event type relabelling, endpoint names, invoice numbers, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.schemas import LEGACY_EVENT_TYPES


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_event_type(col) -> Column:
    """Relabel older event names to their canonical names; other values unchanged."""
    c = _c(col)
    expr = None
    for old, new in LEGACY_EVENT_TYPES.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return expr.otherwise(c)


def endpoint_name(url) -> Column:
    """Endpoint label of a request url.

    The path (text before any ``?``, scheme and host dropped) loses its leading and
    trailing slashes; every character other than an ASCII letter, digit or
    underscore becomes an underscore, and a leading digit gets an underscore
    prefix. The root path gives the empty string.
    """
    u = _c(url)
    path = F.regexp_replace(F.split_part(u, F.lit("?"), F.lit(1)), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    trimmed = F.regexp_replace(path, r"^/+|/+$", "")
    cleaned = F.regexp_replace(trimmed, r"[^A-Za-z0-9_]", "_")
    return F.when(cleaned.rlike(r"^[0-9]"), F.concat(F.lit("_"), cleaned)).otherwise(cleaned)


INVOICE_NUMBER_PATTERN = r"^INV([0-9]{6})([0-9]+)$"


def invoice_month(number) -> Column:
    """The ``yyyyMM`` part of a well-formed invoice number, else NULL."""
    n = _c(number)
    return F.when(n.rlike(INVOICE_NUMBER_PATTERN), F.regexp_extract(n, INVOICE_NUMBER_PATTERN, 1))


def invoice_sequence(number) -> Column:
    """The numeric sequence of a well-formed invoice number, else NULL."""
    n = _c(number)
    return F.when(n.rlike(INVOICE_NUMBER_PATTERN),
                  F.regexp_extract(n, INVOICE_NUMBER_PATTERN, 2).try_cast("decimal(38,0)"))


def invoice_number(month, seq) -> Column:
    """``INV`` + ``yyyyMM`` + sequence zero-padded to at least four digits.

    ``format_string`` pads without truncating, unlike ``lpad``.
    """
    return F.concat(F.lit("INV"), _c(month), F.format_string("%04d", _c(seq).cast("bigint")))


def new_id(*cols) -> Column:
    """A deterministic version-4-shaped UUID from the request key columns.

    Replaying the same request gives the same id, so retried writes stay idempotent.
    """
    h = F.sha2(F.concat_ws("\u0001", *[_c(c).cast("string") for c in cols]), 256)
    nibble = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant_hex = F.lower(F.conv(nibble.bitwiseAND(3).bitwiseOR(8).cast("string"), 10, 16))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant_hex, F.substring(h, 18, 3)), F.substring(h, 21, 12))


UUID4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def as_uuid(col) -> Column:
    """Lower-cased UUID text, NULL unless it has the version-4 shape."""
    low = F.lower(F.trim(_c(col)))
    return F.when(low.rlike(UUID4_PATTERN), low)
