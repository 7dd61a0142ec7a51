"""Exact de-duplication by progressive refinement.

Texts are grouped by length, within a length by a hash of their beginning, and
only those that still have a partner are hashed in full. The first two steps
share one pass over the table. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import key_map, leave_out, maybe_in, store

#: Characters of the normalised text that the second step hashes.
PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for space in " \n\t\x0b\f\r":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def mark_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical without white space. Of equal texts
    the row with the most characters stays, then the one with the smallest id;
    rows that also share that id all have ``kept`` true. Null and empty texts are
    equal to each other. Columns of ``docs`` named like an added one are
    replaced, others may have any names. An empty table gives an empty table.
    """
    names = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    codes = {c: f"c{k}" for k, c in enumerate(names)}
    found = _grouped(docs.select(names).toDF(*codes.values()), codes[text], codes[doc_id])
    return found.select(*[F.col(code).alias(c) for c, code in codes.items()], F.col("_keep_id").alias("keep_id"),
                        F.col("_group_size").alias("group_size"), F.col(codes[doc_id]).eqNullSafe(F.col("_keep_id")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay: exactly one for each distinct text, with the columns of ``docs``.

    Which row stays is as in :func:`mark_exact_duplicates`; of rows that also share
    their id and text, any one does. Only rows with a partner are shuffled with their text.
    """
    row = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    chars = F.length(F.coalesce(text, F.lit(""))).alias("chars")  # after the grouping, no text is needed
    grouped = _grouped(docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id"), row.alias("row"), chars), "text", "id")
    best = F.col("id").eqNullSafe(F.col("_keep_id")) & (F.col("chars") == F.col("_keep_length"))
    paired = store(grouped.where("_group_size > 1").withColumn("_best", best)
                   .groupBy("_length", "_prefix", "_full", F.col("row").alias("_key")).agg(F.max("_best").alias("_best")), "copies")
    # An id may have several texts that differ in white space alone; the first by hash stays.
    chosen = paired.where("_best").groupBy("_length", "_prefix", "_full").agg(F.min("_key").alias("_chosen"))
    judged = paired.join(chosen, ["_length", "_prefix", "_full"]).select("_key", (F.col("_key") == F.col("_chosen")).alias("_kept"))
    return leave_out(docs, row, store(judged, "judged"))


def _grouped(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``docs`` with its steps of refinement, and the id and length that stay of each row's group, and the group's size."""
    body = normalised(F.col(text))
    keyed = (docs.withColumn("_length", F.length(body))
             .withColumn("_prefix", F.xxhash64(F.substring(body, 1, PREFIX_CHARS))))
    key = F.struct("_length", "_prefix")
    started_alike = store(keyed.groupBy("_length", "_prefix").agg(F.count("*").alias("_rows")).where("_rows > 1"), "alike")
    marked = maybe_in(keyed, key, key_map(started_alike, key))
    hashed = marked.withColumn("_full", F.when(F.col("_maybe"), F.sha2(body, 256)).otherwise("")).drop("_maybe")
    keys = ["_length", "_prefix", "_full"]
    best = F.min(F.struct((-F.length(F.coalesce(F.col(text), F.lit("")))).alias("length"), F.col(doc_id).alias("id")))
    groups = hashed.groupBy(keys).agg(best.alias("_best"), F.count("*").alias("_group_size"))
    return (hashed.join(groups, keys).withColumn("_keep_id", F.col("_best.id"))
            .withColumn("_keep_length", -F.col("_best.length")).drop("_best"))
