"""Packing documents into training sequences: a linear program over sequence configurations.

How well pieces fill sequences depends only on how many pieces there are of each
length, a histogram with one bin for each length up to the sequence's. A
configuration is a way to fill one sequence. The program asks for the fewest
sequences whose configurations cover the histogram; multiplicative weights price
the lengths, and a knapsack dynamic program finds the best configurations at these
prices. Once the histogram has been covered a few times, the program's amounts are
rounded to whole sequences. The few pieces left over are packed best fit decreasing. Pieces are then placed by their rank within their
length, so only the histogram and the configurations pass the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import store
from tallyline.llm.tokens import encoder, read_spec

SEQUENCE_TOKENS = 2048
#: The linear program ends when it has covered the histogram so many times, or after so many rounds.
COVERS, ROUNDS = 5, 200
#: Share by which a configuration may be worth less than the best one and still be used in the same round.
SLACK = 0.05
#: How far a length's weight falls, as a power of e, when it is fully covered.
WEIGHT_STEP = 0.05
#: Pieces of one length are ranked in groups of about so many rows, so a frequent length isn't one task.
RANK_ROWS = 10_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, piece, start, length, ids) of each document's token ids, ``end_id`` last.

    Only documents longer than ``capacity`` are cut. ids are little-endian
    unsigned 32-bit integers. Null texts count as empty; repeated rows repeat.
    """
    spec = read_spec(docs.sparkSession, tokenizer)
    kind, end = docs.schema[doc_id].dataType.simpleString(), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                cut = [(row, k, at // 4, ids[at:at + capacity * 4])
                       for row, ids in enumerate(x + end for x in encoder(spec).encode(part.column(1).to_pylist()))
                       for k, at in enumerate(range(0, len(ids), capacity * 4))]
                rows, pieces, starts, ids = zip(*cut)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    return (docs.select(doc_id, text)
            .mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", doc_id))


def best_configurations(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The worth of the dearest pieces that fit into each room up to ``capacity``, and one of these pieces.

    ``price`` is by length; ``lengths`` are the usable ones, longest first, and win ties.
    """
    prices, value = price[lengths], np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    first = np.searchsorted(-lengths, -np.arange(capacity + 1))
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fitting = lengths[first[room]:]
        if len(fitting):
            worth = value[room - fitting] + prices[first[room]:]
            k = int(worth.argmax())
            if worth[k] > value[room] + 1e-9:
                value[room], last[room] = worth[k], fitting[k]
    return value, last


def _pieces(last: np.ndarray, room: int) -> list[int]:
    """The pieces of the best way to fill ``room``."""
    chosen = []
    while room:
        if last[room]:
            chosen.append(int(last[room]))
        room -= int(last[room]) or 1
    return chosen


def plan_sequences(histogram: np.ndarray, capacity: int = SEQUENCE_TOKENS, covers: float = COVERS) -> list[tuple[int, list[int]]]:
    """(sequences, lengths of the pieces in each of them); together they use every piece once.

    ``histogram`` has the number of pieces of each length from 0 to ``capacity``.
    """
    left = histogram.astype(np.int64)
    plan = []
    for amount, pieces in _solve(left, capacity, covers):
        kinds, times = np.unique(pieces, return_counts=True)
        whole = int(min(max(round(amount), 1), (left[kinds] // times).min()))
        if whole:
            left[kinds] -= whole * times
            plan.append((whole, list(pieces)))
    return plan + _best_fit(left, capacity)


def _solve(histogram: np.ndarray, capacity: int, covers: float) -> list[tuple[float, tuple[int, ...]]]:
    """(sequences, configuration) of the linear program, largest amounts first.

    A round prices the lengths once. For each length it then takes the best
    configuration that has such a piece, as long as that is worth nearly as much as
    the best of all at the weights reached by then. It is used until one of its lengths is
    covered, and its lengths' weights fall by the share covered. Configurations that
    waste room are left to the best fit.
    """
    present, total = np.flatnonzero(histogram)[::-1], (histogram * np.arange(capacity + 1)).sum()
    need, weight = np.maximum(histogram, 1), np.arange(capacity + 1, dtype=float)  # at first, a piece is worth its length
    amounts: dict[tuple[int, ...], float] = {}
    covered = 0.0
    for _ in range(ROUNDS if len(present) else 0):
        value, last = best_configurations(weight, present, capacity)
        used = False
        for length in present[np.argsort(-(value[capacity - present] + weight[present]), kind="stable")].tolist():
            pieces = tuple(sorted((length, *_pieces(last, capacity - length))))
            kinds, times = np.unique(pieces, return_counts=True)
            if sum(pieces) == capacity and (weight[kinds] * times).sum() >= (1 - SLACK) * value[capacity]:
                amount = (need[kinds] / times).min()
                amounts[pieces] = amounts.get(pieces, 0.0) + amount
                weight[kinds] *= np.exp(-WEIGHT_STEP * amount * times / need[kinds])
                covered += amount * capacity / total
                used = True
        if covered >= covers or not used:
            break
    return sorted(((amount / covered, pieces) for pieces, amount in amounts.items()), key=lambda x: (-x[0], x[1]))


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fill sequences with the largest piece that still fits, equal sequences at once."""
    plan = []
    while left.any():
        room, pieces, spare = capacity, [], left.copy()
        while True:
            fitting = np.flatnonzero(spare[:room + 1])
            if not len(fitting):
                break
            length = int(fitting[-1])
            times = min(int(spare[length]), room // length)
            pieces += [length] * times
            spare[length] -= times
            room -= times * length
        kinds, times = np.unique(np.array(pieces), return_counts=True)
        whole = int((left[kinds] // times).min())
        left[kinds] -= whole * times
        plan.append((whole, pieces))
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset; no sequence holds more than ``capacity`` tokens.

    ``length`` is from 1 to ``capacity``. The pieces of a sequence lie side by side
    from offset 0. The rows are read more than once, so they must come from storage.
    Columns named like an added one are replaced. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    counts = pieces.groupBy(length).agg(F.count("*").alias("_n"))  # at most a row for each length
    histogram = np.zeros(capacity + 1, np.int64)
    for size, n in counts.collect():
        histogram[size] = n
    slots = _slots(plan_sequences(histogram, capacity))
    key = [c for c in columns if c != "ids"]
    group = F.pmod(F.xxhash64(*key), F.ceil(F.col("_n") / RANK_ROWS))
    dealt = pieces.join(F.broadcast(counts), length).withColumn("_group", group).drop("_n")
    sizes = dealt.groupBy(length, "_group").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(length).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(length, "_group", F.coalesce(before, F.lit(0)).alias("_before"))
    order = Window.partitionBy(length, "_group").orderBy(*key)
    ranked = (dealt.withColumn("_rank", F.row_number().over(order) - 1).join(sizes, [length, "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_before", "_group"))
    return _place(ranked, slots, length, columns)


def _slots(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """By length: (first rank, pieces in a sequence, first sequence, offset of the first piece) in rank order."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for size in sorted(set(lengths), reverse=True):
            n = lengths.count(size)
            slots.setdefault(size, []).append((used.get(size, 0), n, sequence, offset))
            used[size] = used.get(size, 0) + n * times
            offset += n * size
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in slots.items()}


def _place(ranked: DataFrame, slots: dict[int, np.ndarray], length: str, columns: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch[length].to_numpy(), batch["_rank"].to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for size in np.unique(sizes):
                rows, table = np.flatnonzero(sizes == size), slots[int(size)]
                found = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
                turn, place = np.divmod(ranks[rows] - found[:, 0], found[:, 1])
                sequence[rows] = found[:, 2] + turn
                offset[rows] = found[:, 3] + place * size
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    schema = ranked.select(columns).withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Token pieces of all documents, stored once, with their place in a sequence."""
    return pack(store(token_pieces(docs, tokenizer, end_id, capacity, text, doc_id), "pieces"), capacity)
