"""Benchmark items inside documents: size-partitioned MinHash search, then exact containment.

A short item has a tiny Jaccard similarity to a long document, which MinHash can't
find. So the items are partitioned by their number of shingles, and for each
size class every document is covered with overlapping windows twice as long as
the class's largest item: an item lies within one of them, where its similarity
is a quarter or more. One equal MinHash value makes an item a candidate; its
shingles are then looked up in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallyline.llm.shingles import mix, shingle_hashes, text_blocks
from tallyline.llm.storage import leave_out, store

#: With a similarity of 0.2 or more in a window, 48 values all differ once in 40,000 times.
HASHES = 48
#: Items that are sent to the executors at once, about 2 kB each. More items take more passes.
ITEMS_AT_ONCE = 20_000

_FACTORS = mix(np.arange(1000, 1000 + HASHES, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """MinHash values and shingle sets of a bounded number of items, by size class."""

    def __init__(self, ids: list, texts: list[str], words: int) -> None:
        self.ids, self.classes = ids, {}
        self.sets: list[np.ndarray] = []
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            self.sets += [np.unique(s) for s in shingle_hashes(data, offsets, words, whole_short=False)]
        sizes: dict[int, list[int]] = {}
        for item, shingles in enumerate(self.sets):
            if len(shingles):
                sizes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(item)
        for size, members in sizes.items():
            least = np.array([np.multiply.outer(_FACTORS, self.sets[i]).min(axis=1) for i in members])
            values = (least ^ _FACTORS).ravel()  # a value counts only for its own hash function
            order = np.argsort(values)
            begins = np.zeros(1 << 16, bool)
            begins[values >> np.uint64(48)] = True
            self.classes[size] = values[order], np.repeat(members, HASHES)[order], begins

    def candidates(self, shingles: list[np.ndarray]) -> set[tuple[int, int]]:
        """(document, item) where an item shares a MinHash value with a window of a document's shingles."""
        counts = np.array([len(s) for s in shingles])
        first, joined = np.cumsum(counts) - counts, np.concatenate(shingles)
        found: set[tuple[int, int]] = set()
        for size, (values, items, begins) in self.classes.items() if len(joined) else ():
            parts = -(-counts // size)
            owner = np.repeat(np.arange(len(counts)), parts)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
            edges = first[owner] + within * size
            after = np.append(owner[1:] == owner[:-1], False)
            after = np.arange(len(owner)) + after  # the next part of the same document, or the part itself
            for factor in _FACTORS:
                least = np.minimum.reduceat(joined * factor, edges)
                least = np.minimum(least, least[after]) ^ factor
                likely = np.flatnonzero(begins[least >> np.uint64(48)])
                low, high = (np.searchsorted(values, least[likely], side) for side in ("left", "right"))
                for window, a, b in zip(likely[high > low], low[high > low], high[high > low]):
                    found.update((int(owner[window]), item) for item in items[a:b].tolist())
        return found


def contained_items(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    item_text: str = "text", item_id: str = "item_id", words: int = 5,
                    least_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share) where a document holds at least ``least_share`` of an item's shingles.

    Shingles are of ``words`` words in lower case. Items with fewer words are too
    short to tell a leak from chance and match nothing, as do null texts. Each
    input row is judged by itself, so repeated rows repeat their results. Items
    are taken in blocks of ``ITEMS_AT_ONCE``, each against all documents.
    """
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, doc_id), (items, item_id)))
    result_kind = f"{doc_id} {doc_kind}, {item_id} {item_kind}, share double"
    wanted = items.select(item_id, item_text).where(F.col(item_text).isNotNull())
    n_blocks = max(1, -(-wanted.count() // (ITEMS_AT_ONCE * 3 // 4)))
    block = F.pmod(F.xxhash64(item_text, item_id), F.lit(n_blocks))
    found = None
    for k in range(n_blocks):
        rows = wanted.where(block == k).collect()
        part = docs.select(doc_id, text).mapInArrow(
            _search(ItemIndex([r[0] for r in rows], [r[1] for r in rows], words), doc_id, item_id,
                    words, least_share, items.schema[item_id].dataType), result_kind)
        if n_blocks > 1:  # done with this block's index before the next one is built
            part = store(part, "found_items")
        found = part if found is None else found.union(part)
    return found


def _search(index: ItemIndex, doc_id: str, item_id: str, words: int, least_share: float, item_type):
    kind = to_arrow_type(item_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, shares = [], [], []
            for row, data, offsets in text_blocks(batch.column(1)):
                shingles = shingle_hashes(data, offsets, words, whole_short=False)
                for i, item in sorted(index.candidates(shingles)):
                    share = np.isin(index.sets[item], shingles[i]).mean()
                    if share >= least_share:
                        rows.append(row + i)
                        items.append(index.ids[item])
                        shares.append(float(share))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, kind), pa.array(shares, pa.float64())],
                names=[doc_id, item_id, "share"])

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      **options) -> DataFrame:
    """The rows of ``docs`` that hold none of the items.

    Rows that share an id stay or go together, and rows without one stay.
    """
    found = contained_items(docs, items, text, doc_id, **options).select(F.col(doc_id).alias("_key")).distinct()
    return leave_out(docs, F.col(doc_id), store(found.withColumn("_kept", F.lit(False)), "leaks"))
