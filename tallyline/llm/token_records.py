"""Token ids in binary record files with an offset index, for shuffled reads in training.

A file is a run of records. A record is, in little-endian order:

- payload length in bytes, unsigned 64-bit
- masked CRC-32 of those eight bytes, unsigned 32-bit
- payload: one document's token ids, unsigned 16-bit or 32-bit
- masked CRC-32 of the payload, unsigned 32-bit

Masking rotates a checksum right by 15 bits and adds a constant, so that the
checksum of data that itself holds checksums stays useful. The index is a Parquet
table with one row for each record. It names only files that finished, so files
left by lost or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tokens import encoder, read_spec

_MASK_DELTA = 0xA282EAD8
#: Documents that are encoded and written together.
ROWS_AT_ONCE = 256


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; ValueError if a checksum or the length doesn't fit."""
    length, crc = record[:8], record[8:12]
    payload, payload_crc = record[12:-4], record[-4:]
    if (len(record) < 16 or struct.unpack("<Q", length)[0] != len(payload)
            or struct.unpack("<I", crc)[0] != masked_crc(length)
            or struct.unpack("<I", payload_crc)[0] != masked_crc(payload)):
        raise ValueError("damaged record")
    return payload


def write_token_records(docs: DataFrame, tokenizer: str, out_dir: str, end_id: int = 0, text: str = "text",
                        doc_id: str = "doc_id") -> DataFrame:
    """Write the documents in ascending id order; return the index, stored at ``out_dir``/index.

    Each text is encoded whole, with ``end_id`` after it; null counts as empty.
    Null ids come first, rows that share an id lie side by side. An empty table
    gives an empty index. ``out_dir`` is a URI or path that all executors share.
    Index: doc_id, file, file_number, position and size of the record in bytes,
    start (ids of all documents before it), n_tokens, id_bytes.
    """
    spark = docs.sparkSession
    spec = read_spec(spark, tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encode = encoder(spec)
        wide = encode.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
        width, end = (4, "<u4") if wide else (2, "<u2"), np.array([end_id], "<u4").tobytes()
        number, position, start = TaskContext.get().partitionId(), 0, 0
        store, folder = fs.FileSystem.from_uri(out_dir) if "://" in out_dir or out_dir.startswith("file:") else (
            fs.LocalFileSystem(), out_dir)
        name = f"records-{number:05d}-{uuid.uuid4().hex}.bin"
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for row in range(0, len(batch), ROWS_AT_ONCE):
                    part = batch.slice(row, ROWS_AT_ONCE)
                    counts, sizes = [], []
                    for ids in encode.encode(part.column(1).to_pylist()):
                        record = frame(np.frombuffer(ids + end, "<u4").astype(width[1]).tobytes())
                        out.write(record)
                        counts.append(len(ids) // 4 + 1)
                        sizes.append(len(record))
                    before = np.cumsum([position, *sizes])
                    starts = np.cumsum([start, *counts])
                    position, start = int(before[-1]), int(starts[-1])
                    same = lambda value, kind: pa.array([value] * len(part), kind)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), same(name, pa.string()), same(number, pa.int32()), pa.array(before[:-1]),
                         pa.array(sizes, pa.int64()), pa.array(starts[:-1]), pa.array(counts, pa.int64()),
                         same(width[0], pa.int32())],
                        names=["id", "file", "file_number", "position", "size", "start", "n_tokens", "id_bytes"])

    written = (docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
               .mapInArrow(run, f"id {kind}, file string, file_number int, position long, size long, start long, "
                                "n_tokens long, id_bytes int"))
    written.withColumnRenamed("id", doc_id).write.parquet(f"{out_dir}/index")
    return read_index(spark, out_dir)


def read_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The index of the records in ``out_dir``, with ``start`` counted over all files."""
    index = spark.read.parquet(f"{out_dir}/index")
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("_tokens"))
    before = F.sum("_tokens").over(Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file_number", F.coalesce(before, F.lit(0)).alias("_before"))
    return (index.join(F.broadcast(files), "file_number")  # a row for each file
            .withColumn("start", F.col("start") + F.col("_before")).drop("_before"))


def read_token_records(index: DataFrame, out_dir: str, doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, start, n_tokens, ids) read from the files; ids are little-endian unsigned 32-bit integers.

    Any subset of the index can be read, in any order; checksums are verified.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir) if "://" in out_dir or out_dir.startswith("file:") else (
            fs.LocalFileSystem(), out_dir)
        name, file = None, None
        for batch in batches:
            for row in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(row, ROWS_AT_ONCE)
                found = []
                for where, position, size, width in zip(*(part[c].to_pylist() for c in ("file", "position", "size", "id_bytes"))):
                    if where != name:
                        if file:
                            file.close()
                        name, file = where, store.open_input_file(f"{folder}/{where}")
                    payload = unframe(file.read_at(size, position))
                    found.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part[doc_id], part["start"], part["n_tokens"], pa.array(found, pa.binary())],
                    names=["id", "start", "n_tokens", "ids"])
        if file:
            file.close()

    kind = index.schema[doc_id].dataType.simpleString()
    return (index.select(doc_id, "file", "position", "size", "start", "n_tokens", "id_bytes")
            .mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", doc_id))
