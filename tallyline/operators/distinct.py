"""Exact distinct counts from bit maps that can be merged.

The members of a group, such as the customers of a shop in an hour, are kept as rows
of 64 bits: one row for each run of 64 neighbouring ids that occur. Rows of several
hours merge by a bitwise or, so a day's count follows from its hours without reading
the facts again. A group with very many members has very many rows, which are
shuffled by group and run and so are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_bits(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """(``keys``, ``run``, ``bits``) of the 64-bit ids in ``member``; nulls are no members."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(member).bitwiseAND(63).cast("int"))
    return (df.filter(F.col(member).isNotNull())
            .groupBy(*keys, F.shiftright(member, 6).alias("run")).agg(F.bit_or(bit).alias("bits")))


def merge_bits(bits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The members of the larger groups ``keys``, from those of the smaller groups in ``bits``."""
    return bits.groupBy(*keys, "run").agg(F.bit_or("bits").alias("bits"))


def count_members(bits: DataFrame, keys: Sequence[str], out: str = "members") -> DataFrame:
    """(``keys``, ``out``): how many distinct members each group has."""
    return bits.groupBy(*keys).agg(F.sum(F.bit_count("bits")).alias(out))
