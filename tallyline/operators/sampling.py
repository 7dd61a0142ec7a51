"""Seeded exact sampling and seeded shuffling.

Both rank rows by a seeded 64-bit hash of their key, so the result depends only
on the seed and the data, never on partitioning or task order.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the hash by which each round narrows the sampling threshold, and so at most
#: 65,536 counts that reach the driver.
ROUND_BITS = 16
#: Rows around the threshold that may be put in order; more are narrowed down further.
EDGE_ROWS = 10_000


def seeded_hash(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def sample_size(n: int, fraction: float, cap: int | None, max_fraction: float | None = None) -> int:
    """``min(floor(n * fraction), cap)``, the fraction first capped at ``max_fraction``
    (cohorts drawn for churn, for example, never exceed a tenth of their population)."""
    if max_fraction is not None:
        fraction = min(fraction, max_fraction)
    k = int(math.floor(n * fraction))
    return max(0, min(k, cap) if cap is not None else k)


def sample_exact(df: DataFrame, fraction: float, seed: int, key: str, cap: int | None = None,
                 max_fraction: float | None = None) -> DataFrame:
    """Exactly ``min(floor(n * fraction), cap)`` distinct rows, chosen by seeded hash.

    Rows are ranked by ``(hash(seed, key), key)``. One pass counts rows per value of
    the hash's first bits (the counts' sum is ``n``) and finds the value at which the
    sample ends. Rows below it are kept whole. If more than ``EDGE_ROWS`` rows share
    it, the next bits narrow them down in the same way, so however large the table
    is, no task puts more rows in order.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    edge, kept, wanted = hashed, [], None
    for shift in range(64 - ROUND_BITS, -1, -ROUND_BITS):
        start = F.shiftright(F.col("_h"), shift)
        counts = sorted((row["_b"], row["_n"]) for row in
                        edge.groupBy(start.alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect())
        if wanted is None:
            wanted = sample_size(sum(n for _, n in counts), fraction, cap, max_fraction)
            if wanted == 0:
                return df.limit(0)
        for last, rows in counts:
            if rows >= wanted:
                break
            wanted -= rows
        kept.append(edge.filter(start < F.lit(last)))
        edge = edge.filter(start == F.lit(last))
        if rows <= EDGE_ROWS:
            break
    # Rows that still share all bits of their hash are copies of one key.
    chosen = edge.orderBy("_h", key).limit(wanted)
    return reduce(DataFrame.unionByName, kept, chosen).drop("_h")


def shuffle_rows(df: DataFrame, seed: int, key_cols) -> DataFrame:
    """Rows in a seeded random order (a range-partitioned sort on the seeded hash)."""
    cols = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    return (df.withColumn("shuffle_key", seeded_hash(seed, *cols))
            .orderBy("shuffle_key", *cols))
