"""Intermediate tables, and a filter that finds rows by key without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import work_dir

#: Most 64-bit words of a key map, which are rows of two longs: 16 MB. They hold four
#: million keys before more than a few rows in a hundred pass for nothing.
MAP_WORDS = 1 << 20


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    What follows reads the stored columns it needs; a lost executor costs only
    the tasks it ran, since the files outlive it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_map(keys: DataFrame, key: Column) -> DataFrame:
    """A bit map of the hashes of ``key``, with rows (word, bits, words).

    ``keys`` is read twice, so it must come from storage. The map has a word for
    every four keys, up to ``MAP_WORDS``.
    """
    words = min(1 << max(keys.count() // 4, 1).bit_length(), MAP_WORDS)
    h = F.xxhash64(key)
    return (keys.groupBy(F.pmod(F.shiftright(h, 6), F.lit(words)).alias("_word")).agg(F.bit_or(_bit(h)).alias("_bits"))
            .withColumn("_words", F.lit(words)))


def _bit(h: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))


def maybe_in(df: DataFrame, key: Column, bit_map: DataFrame) -> DataFrame:
    """``df`` with a boolean ``_maybe``: false only where ``key`` is surely not in the map.

    The map's size is limited, so it can be broadcast at any number of keys; as it
    fills up, more rows pass and an exact join has to do the rest.
    """
    h = F.xxhash64(key)
    first = bit_map.select("_words").first()
    words = first["_words"] if first else 1
    marked = df.withColumn("_word", F.pmod(F.shiftright(h, 6), F.lit(words)))
    return (marked.join(F.broadcast(bit_map.drop("_words")), "_word", "left")
            .withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(_bit(h)) != 0, F.lit(False)))
            .drop("_word", "_bits"))


def leave_out(docs: DataFrame, key: Column, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't in ``judged``, and one row for each key that is ``_kept`` there.

    ``judged`` (_key, _kept) comes from storage and holds a key once. Most rows are
    surely not in it and stay where they are; only the others are shuffled. Rows
    with a null key stay. Columns of ``docs`` may have any names.
    """
    codes = [f"c{k}" for k in range(len(docs.columns))]
    keyed = docs.withColumn("_leave_out_key", key).toDF(*codes, "_key")
    marked = maybe_in(keyed, F.col("_key"), key_map(judged, F.col("_key")))
    asked = marked.where("_maybe")
    others = asked.join(judged, "_key", "left_anti")
    once = asked.join(judged.where("_kept"), "_key", "left_semi").dropDuplicates(["_key"])
    rows = marked.where("not _maybe").select(codes).union(others.select(codes)).union(once.select(codes))
    return rows.toDF(*docs.columns)
