"""A Merkle manifest of a dataset: one digest stands for all rows, and each row can be checked alone.

Rows are the leaves. Within a group (a language, say) they are ordered, and every
eight neighbours are hashed to one parent until one digest is left. The groups'
digests are folded in the same way to the digest of the dataset.

Spark works on aligned blocks of 512 leaves. A block keeps each of its levels as one
string of hex digests. Since all digests are 64 characters wide, substrings of fixed
width give the eight inputs of a parent, and those on either side of a node are its
siblings. The blocks' own digests are the leaves of the next round, so each round
handles a 512th of the rows of the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ranking import null_safe_join, range_row_number
from tallyline.session import cut_lineage

#: Characters of a digest in hex, and of the eight that make a parent.
WIDTH, RUN = 64, 8 * 64
#: Nodes of a block, and the levels that this spans.
BLOCK, LEVELS = 512, 3

_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: str) -> Column:
    """Digest of a row: each value in its decimal or text form behind its length in bytes and a colon, null as ``-``."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf's up to the last, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The digest that ``leaf`` and the siblings in ``path`` give; it equals the root only for an unchanged row."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def build_manifest(rows: DataFrame, group: str = "lang", order: Sequence[str] = ("doc_id",),
                   leaf: str = "leaf") -> DataFrame:
    """``rows`` with the columns ``path``, ``subroot`` and ``root``.

    ``leaf`` holds each row's digest. Leaves ascend by ``order`` within ``group``,
    and rows that tie there ascend by their digest; groups ascend by name. Null
    sorts first and is a group of its own. ``path`` lists the siblings on the
    left and right at every level up to the root. Repeated rows are leaves of
    their own. Columns named like an added one are replaced. An empty table gives
    an empty manifest.
    """
    rows = rows.drop("path", "subroot", "root")
    kept = F.struct(*rows.columns).alias("_row")
    placed = range_row_number(rows.select(F.col(group).alias("_group"), kept, F.col(leaf).alias("_digest"),
                                          *[F.col(c).alias(f"_by{k}") for k, c in enumerate(order)]),
                              [f"_by{k}" for k in range(len(order))] + ["_digest"], ["_group"], out="_place")
    blocks = _blocks(placed)
    above = _above(blocks)
    groups = above.groupBy("_group").agg(F.min("_top").alias("_digest"))
    named = range_row_number(groups.withColumn("_row", F.struct("_group", "_digest")), ["_group"], out="_place")
    top_blocks = _blocks(named.withColumn("_group", F.lit(0)))
    roots = _members(top_blocks, _above(top_blocks)).select(
        F.col("_row._group").alias("_group"), F.col("_row._digest").alias("_subroot"),
        F.col("_path").alias("_last"), F.col("_top").alias("_root"))
    rooted = (null_safe_join(above, roots, ["_group"])
              .withColumn("_path", F.concat("_path", "_last")).drop("_last"))
    return _members(blocks, rooted).select("_row.*", F.col("_path").alias("path"),
                                           F.col("_subroot").alias("subroot"), F.col("_root").alias("root"))


def _parents(level: str) -> Column:
    """The level above ``level``: the digests of its runs of eight, as one string."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(F.col(level), at, F.lit(RUN)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block of nodes (_group, _place from 1, _digest, _row).

    A group of one block is folded until one digest is left. Any other block is
    folded by all its levels, also where its last runs hold a single node.
    """
    sizes = nodes.groupBy("_group").agg(F.max("_place").alias("_size"))
    at = F.col("_place") - 1
    gathered = (null_safe_join(nodes, sizes, ["_group"])
                .groupBy("_group", "_size", F.floor(at / BLOCK).alias("_block"))
                .agg(F.array_sort(F.collect_list(F.struct("_place", "_digest", "_row"))).alias("_nodes")))
    depth = (F.when(F.col("_size") > 64, LEVELS).when(F.col("_size") > 8, 2)
             .when(F.col("_size") > 1, 1).otherwise(0))
    levels = gathered.withColumn("_depth", depth).withColumn("_level0", F.array_join("_nodes._digest", ""))
    for k in range(LEVELS):
        levels = levels.withColumn(f"_level{k + 1}", F.when(F.col("_depth") > k, _parents(f"_level{k}"))
                                   .otherwise(F.col(f"_level{k}")))
    return cut_lineage(levels)


def _above(blocks: DataFrame) -> DataFrame:
    """(_group, _block, _path, _top): the siblings from each block's digest up to its group's."""
    own = blocks.select("_group", "_block", F.array().cast(_PATH).alias("_path"), F.col(f"_level{LEVELS}").alias("_top"))
    split = blocks.where(F.col("_size") > BLOCK)
    if split.isEmpty():
        return own
    nodes = split.select("_group", (F.col("_block") + 1).alias("_place"), F.col(f"_level{LEVELS}").alias("_digest"),
                         F.struct("_block").alias("_row"))
    higher = _blocks(nodes)
    found = _members(higher, _above(higher)).select("_group", "_row._block", F.col("_path").alias("_higher"),
                                                    F.col("_top").alias("_last"))
    return (null_safe_join(own, found, ["_group", "_block"], "left")
            .select("_group", "_block", F.coalesce("_higher", "_path").alias("_path"), F.coalesce("_last", "_top").alias("_top")))


def _members(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``blocks``, each with the whole path over it and the other columns of ``above``."""
    def step(level: int, place: Column) -> Column:
        at = F.floor((place - 1) % BLOCK / 8 ** level).cast("int") * WIDTH
        run = at - at % RUN
        text = F.col(f"_level{level}")
        return F.struct(F.substring(text, run + 1, at - run).alias("left"),
                        F.substring(text, at + WIDTH + 1, run + RUN - at - WIDTH).alias("right"))

    def member(node: Column) -> Column:
        steps = F.array(*[step(k, node["_place"]) for k in range(LEVELS)])
        return F.struct(node["_row"].alias("_row"), F.slice(steps, F.lit(1), F.col("_depth")).alias("_steps"))

    others = [c for c in above.columns if c not in ("_block", "_path")]
    return (null_safe_join(blocks, above, ["_group", "_block"])
            .select(*others, "_path", F.inline(F.transform("_nodes", member)))
            .withColumn("_path", F.concat("_steps", "_path")).drop("_steps"))
