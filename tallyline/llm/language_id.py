"""Language of texts by compression.

Each language has a dictionary of raw text in lower case. A text is compressed once with every
dictionary; the one that makes it smallest names its language. Where the runner-up
comes close, the answer is marked as not reliable.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text in each dictionary, all that passes the driver for a language.
DICTIONARY_BYTES = 30_000
#: zstandard level: lower ones overlook many short matches.
LEVEL = 6
#: Least share by which the best dictionary beats the next one.
LEAST_MARGIN = 0.01
#: Texts are compressed in pieces of this many bytes: further on, a text would match itself rather than a dictionary.
PIECE_BYTES = 4096
UNKNOWN = "und"

_compressors: dict[str, list] = {}


@dataclass
class LanguageModel:
    """Raw dictionary text by language."""

    dictionaries: dict[str, bytes]

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, margin from 0 to 1); a text without letters is ``und`` with a margin of 0."""
        if not text or not self.dictionaries or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self._ready())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    def _ready(self) -> list:
        """This process's compressors for the dictionaries."""
        key = repr(sorted((lang, hash(d)) for lang, d in self.dictionaries.items()))
        if key not in _compressors:
            _compressors.clear()
            made = []
            for lang, text in sorted(self.dictionaries.items()):
                prepared = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                prepared.precompute_compress(level=LEVEL)
                made.append((lang, zstandard.ZstdCompressor(dict_data=prepared, write_content_size=False)))
            _compressors[key] = made
        return _compressors[key]


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                         size: int = DICTIONARY_BYTES) -> LanguageModel:
    """One dictionary for each language in ``docs``, of about ``size`` characters.

    It holds pieces from the middle of texts, chosen by a hash of the id, a
    bounded number for each language. Null languages and texts are passed over.
    """
    pieces, length = 200, size // 200
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    order = F.xxhash64(F.col(doc_id).cast("string"), F.lit(11))
    start = F.greatest(F.floor((F.length(text) - length) / 2), F.lit(0)) + 1
    piece = F.struct(order.alias("order"), F.substring(F.col(text), start, F.lit(length)).alias("piece"))
    buckets = F.pmod(order, F.lit(pieces))  # one text for each bucket, found by partial aggregation
    rows = (known.groupBy(F.col(lang).alias("lang"), buckets.alias("bucket")).agg(F.min(piece).alias("best"))
            .select("lang", "bucket", "best.piece").collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["bucket"])):
        found.setdefault(row["lang"], []).append(row["piece"])
    return LanguageModel({name: "\n".join(texts).lower().encode() for name, texts in found.items()})


def language(text: Column, model: LanguageModel, least_margin: float = LEAST_MARGIN) -> Column:
    """Struct (lang, margin, reliable) of whole texts.

    ``reliable`` is false where the margin is below ``least_margin``. Null texts and
    texts without a letter are ``und`` and not reliable. Ties go to the language
    that comes first in the alphabet.
    """
    @F.pandas_udf("lang string, margin double, reliable boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "margin"])
        return found.assign(reliable=found["margin"].ge(least_margin) & found["lang"].ne(UNKNOWN))

    return identify(text)
