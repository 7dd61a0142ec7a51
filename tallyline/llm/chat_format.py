"""Chat transcripts as training text, assembled from whole Arrow columns.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break. Texts can hold such control strings themselves: between ``<`` and ``|`` they
get one more backslash, which reading removes again. Segment lengths, offsets and
scatter positions of a batch are computed in numpy, and all bytes are copied into
one buffer that Arrow takes over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def unescape(text: str) -> str:
    """The original of a text inside a formatted turn."""
    return _ESCAPED.sub(r"<\1|", text) if "<\\" in text else text


def _segment(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without nulls."""
    column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def assemble(segments: list[bytes | tuple[np.ndarray, np.ndarray]], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows' segments one after the other: (bytes, offsets of rows, starts of segments by row).

    A segment is the same bytes in every row, or (bytes, offsets) of a column.
    """
    lengths = np.array([np.full(rows, len(s)) if isinstance(s, bytes) else np.diff(s[1]) for s in segments])
    ends = np.cumsum(lengths.T.ravel()).reshape(rows, len(segments))
    starts = ends - lengths.T
    buffer = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for k, segment in enumerate(segments):
        if isinstance(segment, bytes):
            buffer[starts[:, k, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
        else:
            data, offsets = segment
            buffer[np.repeat(starts[:, k] - offsets[:-1], lengths[k]) + np.arange(offsets[0], offsets[-1])] = data[offsets[0]:offsets[-1]]
    return buffer, np.append(starts[:, 0], len(buffer)), starts


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """(conversation, part, formatted, loss) with the turns of each conversation in order.

    ``loss`` lists the byte spans (start, length) of ``formatted`` that hold texts of
    ``learned_role``. A long conversation takes several rows; ``part`` orders them.
    Null texts and roles count as empty, a line break in a role as a space. Null
    turns come first; turns with the same number are ordered by role and text, and
    repeated rows are all kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            roles, texts = (pc.replace_substring_regex(c.fill_null(""), r"<(\\*)\|", r"<\\\1|")
                            for c in (batch.column(2), batch.column(3)))
            roles = pc.replace_substring(roles, "\n", " ")
            buffer, rows, starts = assemble(
                [b"<|im_start|>", _segment(roles), b"\n", _segment(texts), b"<|im_end|>\n"], len(batch))
            ids = pc.fill_null(pc.not_equal(batch.column(0)[1:], batch.column(0)[:-1]), True).to_numpy(zero_copy_only=False)
            first = np.append(0, np.flatnonzero(ids) + 1)
            learned = np.flatnonzero(pc.equal(roles, learned_role).to_numpy(zero_copy_only=False))
            owner = np.searchsorted(first, learned, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(starts[learned, 3] - rows[first[owner]]), pa.array(starts[learned, 4] - starts[learned, 3])],
                names=["start", "length"])
            bounds = np.append(first, len(batch))
            formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(rows[bounds].astype(np.int64)), pa.py_buffer(buffer))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first)), pa.array(part + np.arange(len(first))), formatted.cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, bounds), pa.int32()), spans)],
                names=["id", "part", "formatted", "loss"])
            part += len(first)

    kind = turns.schema[conversation].dataType.simpleString()
    order = [F.col(c) for c in (conversation, turn, role, text)]
    # Ranges of conversation and turn, so that a conversation of any length is spread over tasks.
    return (turns.select(*order).repartitionByRange(conversation, turn).sortWithinPartitions(*order)
            .mapInArrow(run, f"id {kind}, part long, formatted string, loss array<struct<start:long,length:long>>")
            .withColumnRenamed("id", conversation))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in formatted text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]
