"""Ready-to-run jobs over the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``conversations``.

Each takes a session and the folder that holds the tables. Digests stand in for
texts and ids, so that results stay small and can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.chat_format import format_conversations, read_turns, unescape
from tallyline.llm.collocations import collocations
from tallyline.llm.decontamination import contained_items
from tallyline.llm.exact_dedup import mark_exact_duplicates, normalised
from tallyline.llm.html_text import extract_main_text
from tallyline.llm.language_id import language, train_language_model
from tallyline.llm.near_dedup import near_duplicate_components
from tallyline.llm.packing import pack, token_pieces
from tallyline.llm.quality import quality_score, train_quality_model
from tallyline.llm.storage import store
from tallyline.llm.token_records import read_token_records, write_token_records
from tallyline.llm.url_filter import judge_urls, train_url_model
from tallyline.session import work_dir

#: Sites whose pages are taken or left whatever their words; the longest rule that fits decides.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


#: Bytes of rows that Spark hands to a Python worker at once, so that long texts don't add up in memory.
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder ``root``, for jobs whose Python workers take their rows in bounded batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int):
    """A fixed fold from 0 to ``folds`` - 1 for each document."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, root, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 5) == 0
    model = train_quality_model(docs, table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as training text and read it back: one row of counts and digests for each conversation."""
    parts = format_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state:
                        done.append(state)
                    current, state = row["conv_id"], [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                found, data = read_turns(row["formatted"]), row["formatted"].encode()
                state[1] += len(found)
                for role, text in found:
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    learned = unescape(data[span["start"]:span["start"] + span["length"]].decode())
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(row["formatted"])
            yield _digest_rows(done, batch.schema.field("conv_id").type)
        if state:
            yield _digest_rows([state], batch.schema.field("conv_id").type)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").drop("part")
            .mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))


def _digest_rows(states: list[list], kind: pa.DataType) -> pa.RecordBatch:
    values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in state] for state in states]
    columns = list(zip(*values)) or [[]] * 6
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicates of every document, on shingles of four words."""
    found = near_duplicate_components(table(spark, root, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    marked = mark_exact_duplicates(docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 4) == 2
    model = train_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"), "found.reliable"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with the share of the item found."""
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each page, by its address."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, train_url_model(pages), SITE_RULES).drop("url")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    pieces = token_pieces(table(spark, root, "documents"), vocabulary(WORD_VOCABULARY))
    return pack(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to record files and read back."""
    out_dir = work_dir(spark, "token_records")
    index = write_token_records(table(spark, root, "documents"), vocabulary(BYTE_VOCABULARY), out_dir)
    return read_token_records(index, out_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language."""
    return collocations(table(spark, root, "documents"))
