"""Near-duplicate documents: MinHash bands propose pairs, a sequential Bayesian test
thins them, and full shingle sets confirm the rest.

1. Documents with equal shingle sets become one representative.
2. Each representative gets a MinHash signature. Representatives that agree on a
   whole band of it share a bucket.
3. Every member of a bucket is compared with the member that shares buckets with the
   most others, usually the text that the others were copied from. This joins groups
   of copies, however large, with a pair or two for each member.
4. Buckets that still hold several components are compared in full, in blocks,
   across components only: a pair inside one component could add nothing.
5. A comparison reads the signatures a batch of values at a time and stops once
   the similarity is, at the chosen miss probability, below the threshold. What
   survives is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.shingles import mix, shingle_hashes, text_blocks
from tallyline.llm.storage import key_map, leave_out, maybe_in, store

#: At a similarity of 0.8, two documents share none of 36 bands of 7 values once in 5,000 times.
BANDS, BAND_ROWS = 36, 7
#: Values of a signature, which the bands use the first of, and how many are compared before each decision.
VALUES, BATCH = 512, 32
#: Members of a bucket that one task compares with as many others.
BLOCK = 1024

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicate_components(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                              percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when 100 * shared shingles >= ``percent`` * shingles
    of either. ``component_id`` is the smallest id reachable over links. Texts
    shorter than ``words`` words have one shingle; null texts and texts without
    words have none and stay alone. Rows that share an id are one document to
    the links; a null id keeps a null component. ``miss`` is the probability of
    a similarity above the threshold at which a comparison is given up.
    """
    sketches = store(sketch(docs, text, doc_id, words), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    copies = store(sketches.where("n_shingles > 0").groupBy(sets)
                   .agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"),
                        F.min_by("signature", "id").alias("signature")).where("id is not null"), "copies")
    members = store(copies.select("id", "n_shingles", F.posexplode("bands").alias("band", "value")), "bands")
    sizes = members.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    members = store(members.join(sizes, ["band", "value"]), "buckets")
    central = members.groupBy("id").agg(F.sum("size").alias("_shared"))
    pivots = (members.join(central, "id").groupBy("band", "value")
              .agg(F.max_by("id", F.struct("_shared", F.xxhash64("id"))).alias("pivot")))
    size = copies.select(F.col("id").alias("pivot"), F.col("n_shingles").alias("_n"), F.col("signature").alias("_other"))
    near = (members.join(pivots, ["band", "value"]).where("id <> pivot").select("id", "pivot").distinct()
            .join(copies.select("id", "n_shingles", "signature"), "id").join(size, "pivot")
            .where(_sizes_allow("n_shingles", "_n", percent)))
    pairs = store(_plausible(near, percent / 100, miss), "pairs")
    sets_of = (docs, text, doc_id, words)
    links = store(confirm(pairs, *sets_of, percent), "links")
    found = connected_components(links)
    rest = store(_between_components(members, copies, found, percent, miss), "pairs")
    if not rest.isEmpty():
        found = connected_components(links.union(confirm(rest, *sets_of, percent)))
    groups = (copies.select(*sets, "id").join(found, "id", "left")
              .select(*sets, F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", *sets).join(groups, sets, "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component.

    Rows that share an id stay or go together, and rows without one stay.
    """
    found = near_duplicate_components(docs, text, doc_id, words, percent)
    gone = found.where(F.col("component_id") != F.col(doc_id)).select(F.col(doc_id).alias("_key")).distinct()
    return leave_out(docs, F.col(doc_id), store(gone.withColumn("_kept", F.lit(False)), "copies"))


def sketch(docs: DataFrame, text: str, doc_id: str, words: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands, signature) of each row; equal sets have equal set_a and set_b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                rows = [_sketch_one(np.unique(s)) for s in shingle_hashes(data, offsets, words)]
                n, a, b, bands, signature = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(rows)), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                     pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _sketch_one(shingles: np.ndarray) -> tuple:
    if not len(shingles):
        return 0, 0, 0, None, None
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[k:k + 512]).min(axis=1), out=least)
    factors = _FACTORS[:BAND_ROWS]
    bands = mix((least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * factors).sum(axis=1, dtype=np.uint64))
    a = shingles.sum(dtype=np.uint64)
    b = mix(shingles).sum(dtype=np.uint64)
    return len(shingles), int(a.view(np.int64)), int(b.view(np.int64)), bands.view(np.int64), mix(least).astype(np.uint8).tobytes()


def _sizes_allow(a: str, b: str, percent: int):
    """Sets can only be similar enough if the smaller is large enough beside the larger."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def least_matches(threshold: float, miss: float) -> list[tuple[int, int]]:
    """(values compared, fewest matches) at which a pair still goes on.

    With a uniform prior, similarity after m matches of n values follows a
    Beta(m + 1, n - m + 1) distribution. A pair goes on while the probability of
    a similarity of ``threshold`` or more is at least ``miss``.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    limits = []
    for n in range(BATCH, VALUES + 1, BATCH):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid)
                             + math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n - m + 1))
            if density[grid >= threshold].sum() / 20000 >= miss:
                break
        limits.append((n, m))
    return limits


def _surviving(left: np.ndarray, right: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the row pairs of two signature matrices that pass every decision."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int32), 0
    for n, least in limits:
        matches += (left[alive, done:n] == right[alive, done:n]).sum(axis=1, dtype=np.int32)
        passed = matches >= least
        alive, matches, done = alive[passed], matches[passed], n
    return alive


def _matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, VALUES)


def _plausible(pairs: DataFrame, threshold: float, miss: float) -> DataFrame:
    """(a, b) of the pairs (id, pivot, signature, _other) that the sequential test leaves."""
    limits = least_matches(threshold, miss)

    def run(frames):
        for frame in frames:
            if len(frame):
                alive = _surviving(_matrix(frame["signature"]), _matrix(frame["_other"]), limits)
                yield frame[["id", "pivot"]].iloc[alive].set_axis(["a", "b"], axis=1)

    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.select("id", "pivot", "signature", "_other").mapInPandas(run, f"a {kind}, b {kind}")


def _between_components(members: DataFrame, copies: DataFrame, found: DataFrame,
                        percent: int, miss: float) -> DataFrame:
    """Plausible pairs (a, b) that share a bucket and lie in different components.

    A bucket's members are dealt into blocks by hash. Each pair of blocks is one
    group, so a bucket of any size is spread over many bounded groups. A pair that
    shares several buckets is compared in the first of them only.
    """
    limits = least_matches(percent / 100, miss)
    placed = (members.where("size > 2")
              .join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = (placed.groupBy("band", "value").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .where("_low <> _high").select("band", "value"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (placed.join(mixed, ["band", "value"]).join(copies.select("id", "signature", "bands"), "id")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(frame):
        left, right = frame[frame["own"] == frame["low"]], frame[frame["own"] == frame["high"]]
        a_sig, b_sig = _matrix(left["signature"]), _matrix(right["signature"])
        ids, n, component = (right[c].to_numpy() for c in ("id", "n_shingles", "component"))
        band = int(frame["band"].iloc[0])
        a_bands, b_bands = (np.array(side["bands"].tolist(), np.int64).reshape(len(side), BANDS)[:, :band] for side in (left, right))
        found_a, found_b = [], []
        for i, (a, size, group) in enumerate(zip(left["id"], left["n_shingles"], left["component"])):
            other = np.flatnonzero((component != group) & (np.minimum(n, size) * 100 >= np.maximum(n, size) * percent))
            other = other[~(b_bands[other] == a_bands[i]).any(axis=1)]
            alive = other[_surviving(np.broadcast_to(a_sig[i], (len(other), a_sig.shape[1])), b_sig[other], limits)]
            found_a += [a] * len(alive)
            found_b += ids[alive].tolist()
        return type(frame)({"a": found_a, "b": found_b})

    kind = copies.schema["id"].dataType.simpleString()
    pairs = (dealt.select("band", "value", "low", "high", "own", "id", "n_shingles", "component", "signature", "bands")
             .groupBy("band", "value", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirm(pairs: DataFrame, docs: DataFrame, text: str, doc_id: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = maybe_in(docs.select(doc_id, text), F.col(doc_id), key_map(ids, F.col("id"))).where("_maybe")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                sets = [np.unique(s).view(np.int64) for s in shingle_hashes(data, offsets, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sets, pa.list_(pa.int64()))], names=["id", "set"])

    kind = docs.schema[doc_id].dataType.simpleString()
    sets = wanted.select(doc_id, text).mapInArrow(run, f"id {kind}, set array<long>")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
            .withColumn("_same", F.size(F.array_intersect("set_a", "set_b"))))
    union = F.size("set_a") + F.size("set_b") - F.col("_same")
    return both.where(F.col("_same") * 100 >= union * percent).select("a", "b")
