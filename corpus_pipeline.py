"""From raw documents to packed training sequences, a stage at a time.

Every stage takes (spark, docs, folder of the tables) and returns the documents it
keeps; the last returns the pieces of the packed sequences. Stages are written and
read again in between, so each can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.exact_dedup import drop_exact_duplicates
from tallyline.llm.jobs import WORD_VOCABULARY, fold, table, vocabulary
from tallyline.llm.near_dedup import drop_near_duplicates
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality import drop_low_quality, train_quality_model
from tallyline.llm.storage import store


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents the quality model accepts."""
    return drop_low_quality(docs, train_quality_model(docs, table(spark, root, "labels").where(fold("doc_id", 5) != 0)))


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, table(spark, root, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their place in training sequences."""
    return pack_documents(docs, vocabulary(WORD_VOCABULARY))


STAGES = [("quality", quality), ("exact_duplicates", exact_duplicates), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, root), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, root)
