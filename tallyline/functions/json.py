"""JSON payload helpers.

Payloads are JSON text. One ``from_json`` into ``map<string,string>`` parses a
payload once for all of its keys; numbers come back as their exact text, so a
64-bit id reads the same whether it was written as a number or a string.
Malformed text, JSON ``null`` and non-object values give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAP_SCHEMA = "map<string,string>"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_payload(col) -> Column:
    """The payload as ``map<string,string>``; NULL unless it is a JSON object."""
    return F.from_json(_c(col), _MAP_SCHEMA)


def payload(col, key: str) -> Column:
    """Text of a top-level key (the ``->>`` operator); NULL when absent."""
    return F.get_json_object(_c(col), f"$.{key}")


def payload_key(parsed: Column, key: str) -> Column:
    """Text of a key from an already parsed payload map."""
    return parsed.getItem(key)


def payload_id(parsed: Column, *keys: str) -> Column:
    """First present key read as a 64-bit id (JSON number or decimal string)."""
    cols = [parsed.getItem(k).try_cast("bigint") for k in keys]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def payload_has(col, key: str, value) -> Column:
    """Top-level key and value containment, compared as text."""
    return payload(col, key) == F.lit(str(value))


def is_json_object(col) -> Column:
    """True when the whole text is one JSON object.

    Spark's JSON reader stops at the end of the first value. Read as the only
    element of an array, the text can't go on behind its object. Single quotes
    and NaN are not JSON.
    """
    c = _c(col)
    alone = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{_MAP_SCHEMA}>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Counts an object as 1 and anything else as 2, in one expression so that the text is parsed once.
    found = F.aggregate(alone, F.lit(0), lambda n, x: n + F.when(x.isNull(), 2).otherwise(1))
    return F.coalesce(c.rlike(r"^\s*\{[\s\S]*\}\s*$") & (found == 1), F.lit(False))


def merge_payload(col, **fields) -> Column:
    """Add keys to a payload; new values win. The result is JSON text.

    Numbers, arrays and nested objects of the payload stay what they are.
    """
    kind = "map<string,variant>"
    parsed = F.coalesce(F.from_json(_c(col), kind), F.from_json(F.lit("{}"), kind))
    kept = F.map_filter(parsed, lambda k, v: ~k.isin(list(fields)))
    added = F.create_map(*[x for k, v in fields.items()
                           for x in (F.lit(k), (v if isinstance(v, Column) else F.lit(v)).cast("variant"))])
    return F.to_json(F.map_concat(kept, added))
