"""Phrases of two to four words that occur together far more often than apart.

A phrase is cut in two where that makes its score lowest, and the score is twice the
share of the parts' occurrences that the whole phrase takes, in millionths. So phrases
that stand or fall together score near a million.

The search is best first. A prefix that occurs f times can't grow into a phrase that
occurs more often, which bounds the score of whatever grows from it. Each language
has a floor: only prefixes whose bound reaches it are grown by a word, and only
phrases that reach it are compared with the longer phrases around them. Once enough
phrases have reached the floor, no other can overtake them, and the language is
settled. Otherwise its floor sinks and the frontier moves on.

Growing a set of prefixes means one pass over the texts. Which prefixes are in the set
is sent along as a bit map of limited size. A full map only lets more phrases be
counted; joins on the phrases themselves then do the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.shingles import mix, text_blocks, word_spans
from tallyline.llm.storage import store

#: Longest phrase, fewest occurrences, and percentage at which a longer phrase replaces one inside it.
WORDS, LEAST, COVERED = 4, 30, 80
#: Texts counted at once, in bytes.
BLOCK_BYTES = 1 << 20
#: Most 64-bit words of a bit map: 8 MB, which the driver reads and broadcasts.
MAP_WORDS = 1 << 20

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BREAKS = _ENDS.copy()
_BREAKS[[*b" \t"]] = True
_FACTORS = mix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)
_PHRASE = ["lang", "phrase"]


def collocations(docs: DataFrame, first: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``first`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of
    the language. A-Z count as a-z; words end at spaces and tabs, and phrases don't
    reach over ``.,;:!?`` or line breaks. A phrase is left out if a longer one
    that holds it occurs at least 80 percent as often. Higher scores come first,
    then higher counts, then phrases in byte order. Null texts are empty and a
    null language is ``und``. Repeated rows count repeatedly. An empty table
    gives an empty result.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    every = store(_count(docs, 1), "words")
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    words = store(every.where(F.col("f") >= LEAST).withColumns({"lefts": _none(), "rights": _none()}), "words")
    in_words = _bit_map(words)
    pairs = store(_with_parts(_count(docs, 2, [[(in_words, 0, 1)], [(in_words, 1, 1)]]), words, words), "phrases")
    in_pairs = _bit_map(pairs)

    found, open_docs, open_pairs, wanted = None, docs, pairs, 2 * first
    while True:
        floors = store(_floors(open_pairs, wanted), "floors")
        best = store(_above_floor(open_docs, open_pairs, in_pairs, floors), "phrases")
        settled = (floors.join(best.groupBy("lang").agg(F.count("*").alias("_found")), "lang", "left")
                   .where((F.col("floor") == 0) | (F.col("_found") >= first)).select("lang"))
        done = best.join(settled, "lang", "left_semi")
        found = done if found is None else found.union(done)
        rest = store(floors.join(settled, "lang", "left_anti").select("lang"), "open")
        if rest.isEmpty():
            break
        open_docs, open_pairs = docs.join(rest, "lang", "left_semi"), pairs.join(rest, "lang", "left_semi")
        wanted *= 8
    return _ranked(_spelled(found, words), first).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _above_floor(docs: DataFrame, pairs: DataFrame, in_pairs: _Map, floors: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of all phrases that reach their language's floor and aren't part of a longer one."""
    shorter, found = pairs, None
    for width in range(3, WORDS + 2):
        near = shorter.join(floors, "lang").withColumn("cut", _weakest_cut())
        live = near.where(F.col("cut.score") >= F.col("floor"))
        if width > WORDS:
            return found.union(_phrases(live))
        heads = store(near.where(_score(F.col("f"), F.col("lefts")[0] + F.col("f")) >= F.col("floor"))
                      .select(*_PHRASE), "frontier")
        grows = [(_bit_map(heads), 0, width - 1), (_bit_map(live), 1, width - 1)]
        known = [[(in_pairs, k, 2)] for k in range(width - 1)]
        longer = store(_count(docs, width, [*known, grows]), "phrases")
        around = (longer.select("lang", F.explode(F.array(_head(), _tail())).alias("phrase"), "f")
                  .groupBy(*_PHRASE).agg(F.max("f").alias("_around")))
        kept = (live.join(around, _PHRASE, "left")
                .where(F.col("_around").isNull() | (F.col("_around") * 100 < F.col("f") * COVERED)))
        found = _phrases(kept) if found is None else found.union(_phrases(kept))
        grown = longer.withColumn("_head", _head()).join(heads.withColumnRenamed("phrase", "_head"), ["lang", "_head"], "left_semi").drop("_head")
        # A part at the end of a grown phrase may not have been worth growing to, so it is counted now.
        parts = store(grown.select("lang", _tail().alias("phrase")).distinct().join(shorter, _PHRASE, "left_anti"), "parts")
        tails = shorter
        if not parts.isEmpty():
            late = _count(docs, width - 1, [[(_bit_map(parts), 0, width - 1)]]).join(parts, _PHRASE, "left_semi")
            tails = shorter.unionByName(_with_parts(late, pairs, pairs))
        shorter = store(_with_parts(grown, shorter, tails), "phrases")
    return found


def _none() -> Column:
    return F.array().cast("array<long>")


def _head() -> Column:
    return F.slice("phrase", F.lit(1), F.size("phrase") - 1)


def _tail() -> Column:
    return F.slice("phrase", F.lit(2), F.size("phrase") - 1)


def _score(a: Column, apart: Column) -> Column:
    """floor(2000000 * a / apart), exact for any count."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000), apart.cast("decimal(20,0)"))


def _weakest_cut() -> Column:
    """The cut with the lowest score, the first one if several tie: (score, k, l, r)."""
    cuts = F.transform(F.arrays_zip("lefts", "rights"), lambda cut, k: F.struct(
        _score(F.col("f"), cut["lefts"] + cut["rights"]).alias("score"), k.alias("k"),
        cut["lefts"].alias("l"), cut["rights"].alias("r")))
    return F.array_min(cuts)


def _with_parts(counts: DataFrame, heads: DataFrame, tails: DataFrame) -> DataFrame:
    """``counts`` with the counts of the parts on both sides of every cut: ``lefts`` and ``rights``."""
    left = heads.select("lang", F.col("phrase").alias("_head"), F.concat("lefts", F.array("f")).alias("lefts"))
    right = tails.select("lang", F.col("phrase").alias("_tail"), F.concat(F.array("f"), "rights").alias("rights"))
    return (counts.withColumn("_head", _head()).withColumn("_tail", _tail())
            .join(left, ["lang", "_head"]).join(right, ["lang", "_tail"]).select(*_PHRASE, "f", "lefts", "rights"))


def _phrases(scored: DataFrame) -> DataFrame:
    return scored.select(*_PHRASE, F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")


def _floors(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, floor): a score that about ``wanted`` pairs of the language reach, or 0 if it has fewer.

    Scores are counted in steps of a thousandth first, so only these counts are put in order.
    """
    steps = (pairs.withColumn("step", F.call_function("div", _weakest_cut()["score"], F.lit(1000)))
             .groupBy("lang", "step").agg(F.count("*").alias("_pairs")))
    down = Window.partitionBy("lang").orderBy(F.desc("step"))
    reached = steps.withColumn("_reached", F.sum("_pairs").over(down))
    return reached.groupBy("lang").agg(F.coalesce(
        F.max(F.when(F.col("_reached") >= wanted, F.col("step") * 1000)), F.lit(0)).alias("floor"))


def _spelled(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with its phrases as text."""
    spelling = words.select("lang", F.col("phrase")[0].alias("word"), "spelling")
    return (found.select("*", F.posexplode("phrase").alias("place", "word")).join(spelling, ["lang", "word"])
            .groupBy(*_PHRASE, "a", "l", "r", "score")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "spelling"))),
                                          lambda x: x["spelling"]), " ").alias("_text"))
            .drop("phrase").withColumnRenamed("_text", "phrase"))


def _ranked(found: DataFrame, first: int) -> DataFrame:
    """The first phrases of each language, taken from the first of each of its shares."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    short = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= first)
    whole = Window.partitionBy("lang").orderBy(*order)
    return short.withColumn("rank", F.row_number().over(whole).cast("long")).where(F.col("rank") <= first)


# Counting in the texts ---------------------------------------------------------------------------

class _Map:
    """A broadcast bit map of phrases: false only for phrases that surely aren't in it."""

    def __init__(self, spark, bits: np.ndarray) -> None:
        self.bits = spark.sparkContext.broadcast(bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bits = self.bits.value
        words = bits[(keys >> np.uint64(6)) & np.uint64(len(bits) - 1)]
        return (words >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_map(phrases: DataFrame) -> _Map:
    """A bit map with some 16 bits for each phrase, as long as it isn't full."""
    count = phrases.count()
    size = min(1 << max(count // 4, 64).bit_length(), MAP_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            names, codes = _languages(batch.column(0))
            words = batch.column(1)
            keys = _keys(names[codes], words.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(words), -1).T)
            yield pa.RecordBatch.from_arrays(
                [pa.array(((keys >> np.uint64(6)) & np.uint64(size - 1)).astype(np.int64)),
                 pa.array((np.uint64(1) << (keys & np.uint64(63))).view(np.int64))], names=["word", "bits"])

    rows = (phrases.select(*_PHRASE).mapInArrow(run, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(size, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return _Map(phrases.sparkSession, bits)


def _languages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct languages of a batch, and each row's place among them."""
    coded = column.dictionary_encode()
    hashes = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()]
    return np.array(hashes, np.uint64), coded.indices.to_numpy()


def _keys(langs: np.ndarray, words: Sequence[np.ndarray]) -> np.ndarray:
    """A hash for each phrase, whose first words are ``words[0]`` and so on."""
    total = langs.copy()
    for word, factor in zip(words, _FACTORS):
        total += word * factor
    return mix(total)


def _count(docs: DataFrame, width: int, rules: Sequence[Sequence[tuple[_Map, int, int]]] = ()) -> DataFrame:
    """(lang, phrase, f): how often phrases of ``width`` words occur.

    A phrase is an array of hashes of its words; single words also have their
    ``spelling``. Each rule is a list of (map, start, length), one of which has to
    hold the words in that place. Without rules all phrases are counted, with
    rules those that occur often enough. Blocks count for themselves first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                starts, ends, words = word_spans(data, offsets, _BREAKS)
                piece = _ENDS[data].astype(np.int32)
                np.add.at(piece, offsets[:-1][offsets[:-1] < len(data)], 1)
                piece = np.cumsum(piece)[starts]
                langs, codes = _languages(batch.column(0).slice(row, len(offsets) - 1))
                code = np.repeat(codes, np.diff(np.searchsorted(starts, offsets)))
                at = np.arange(max(len(words) - width + 1, 0))
                at = at[piece[at] == piece[at + width - 1]]
                for rule in rules:
                    held = np.zeros(len(at), bool)
                    for held_by, start, length in rule:
                        held |= held_by.holds(_keys(langs[code[at]], [words[at + start + k] for k in range(length)]))
                    at = at[held]
                keys = _keys(langs[code[at]], [words[at + k] for k in range(width)])
                _, one, counts = np.unique(keys, return_index=True, return_counts=True)
                at = at[one]
                phrases = np.stack([words[at + k] for k in range(width)], axis=1).view(np.int64).ravel()
                names = batch.column(0).slice(row, len(offsets) - 1).dictionary_encode().dictionary
                columns = [names.take(pa.array(code[at])),
                           pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * width), pa.array(phrases)),
                           pa.array(counts.astype(np.int64))]
                if width == 1:
                    raw = data.tobytes()
                    columns.append(pa.array([raw[a:b].lower().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "f", "spelling"][:len(columns)])

    spelling = ["spelling"] if width == 1 else []
    found = (docs.select("lang", "text")
             .mapInArrow(run, "lang string, phrase array<long>, f long" + (", spelling string" if spelling else ""))
             .groupBy(*_PHRASE, *spelling).agg(F.sum("f").alias("f")))
    return found.where(F.col("f") >= LEAST) if rules else found
