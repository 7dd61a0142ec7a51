"""Token ids of whole texts, for any vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array

import pyarrow as pa
from pyspark.sql import SparkSession

#: Distinct words whose ids a Python worker remembers, some 200 bytes each.
CACHED_WORDS = 500_000
#: Longer words rarely come back and aren't remembered.
CACHED_LENGTH = 16

_WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_RARE_WHITE = re.compile(r"[\0\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Letters that tokenizers keep together in a word and that normalising changes one by one: Latin but for the
#: dotted capital I, Greek and Cyrillic.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f\u0391-\u03a1\u03a3-\u03a9\u03b1-\u03c9\u0400-\u0481"
#: A line break, a word of letters with the space before it, and the punctuation after it, without apostrophes.
_PARTS = re.compile(rf"(\n?)( ?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
#: Words that tell whether a tokenizer splits at these parts.
_SAMPLES = "Word", "stra\xdfe,", " \xc9tat...", "\nvoil\xe0!?", "\n na\xefve;", "\u0421\u043b\u043e\u0432\u043e"
_encoders: dict[str, Encoder] = {}


class _Spelling(dict):
    """How the vocabulary writes a character, for ``str.translate``; each is asked of the tokenizer once."""

    def __init__(self, tokenizer) -> None:
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        text = self.normalizer.normalize_str(chr(code)) if self.normalizer else chr(code)
        self[code] = "".join(part for part, _ in self.splitter.pre_tokenize_str(text)) if self.splitter else text
        return self[code]


class Encoder:
    """Encodes texts a word at a time and remembers the ids of words.

    It is for tokenizers that split a text before white space and treat each
    part by itself, as byte-level and word-end vocabularies do; the ids are then
    those of the whole text. As the library does by itself, it gives a control string
    in a text, such as ``<|endoftext|>``, its own id.

    Most new words are letters and punctuation. Where the parts to merge are plain to
    see, they go straight to the tokenizer's model, which spares the library's
    normalising and splitting of each word; other words take the library's whole way.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use the cores
        self.tokenizer = Tokenizer.from_str(spec)
        #: Whether neither the case of a word nor the white space before it changes its ids.
        self.plain = len({tuple(self.tokenizer.encode(x, add_special_tokens=False).ids) for x in ("a b", " A\nB")}) == 1
        self.known: dict[str, bytes] = {}
        self.model, self.spelling = self.tokenizer.model, _Spelling(self.tokenizer)
        self.marks: dict[str, bytes] = {}
        #: Whether the model alone gives the ids of words that match ``_PARTS``.
        self.direct = (not any(_PARTS.fullmatch(text) for x in self.tokenizer.get_added_tokens_decoder().values()
                               for text in (x.content, f"a{x.content}", f"{x.content}a"))
                       and all(self._merge(_PARTS.fullmatch(x)) == self._whole([x])[0] for x in _SAMPLES))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        chunks = [_chunks(text, self.plain) if text else [] for text in texts]
        new = set().union(*chunks).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*chunks)
        others = []
        for word in new:
            parts = _PARTS.fullmatch(word) if self.direct else None
            if parts:
                self.known[word] = self._merge(parts)
            else:
                others.append(word)
        for start in range(0, len(others), 5000):
            some = others[start:start + 5000]
            self.known.update(zip(some, self._whole(some)))
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in chunks]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return encoded

    def _whole(self, words: list[str]) -> list[bytes]:
        """The ids of each word by all steps of the tokenizer."""
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merge(self, parts: re.Match) -> bytes:
        """The ids of a word that matches ``_PARTS``, by the tokenizer's model."""
        before, letters, after = parts.groups()
        ids = self.known.get(letters)
        if ids is None:
            ids = self._ids(letters)
        return self._mark(before) + ids + self._mark(after) if before or after else ids

    def _mark(self, part: str) -> bytes:
        """The ids of a line break or a run of punctuation; short ones are remembered."""
        ids = self.marks.get(part)
        if ids is None:
            ids = self._ids(part)
            if len(part) <= 3:
                self.marks[part] = ids
        return ids

    def _ids(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part.translate(self.spelling))]).tobytes()


def _chunks(text: str, plain: bool) -> list[str]:
    """The words of a text, each with the white space before it, or bare and in lower case if ``plain``."""
    if plain and not _RARE_WHITE.search(text):  # control strings tell upper from lower case
        return text.split() if "<|" in text else text.encode().lower().decode().split()
    if any(pair in text for pair in ("  ", " \n", "\n ", "\n\n")) or _RARE_WHITE.search(text):
        return _CHUNK.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def encoder(spec: str) -> Encoder:
    """This Python worker's encoder for ``spec``, shared by its tasks."""
    if spec not in _encoders:
        _encoders.clear()
        pa.default_memory_pool().release_unused()  # what earlier jobs left behind in this worker
        _encoders[spec] = Encoder(spec)
    return _encoders[spec]


def read_spec(spark: SparkSession, path: str) -> str:
    """The tokenizer file at ``path``: a local file of the driver, or one that Spark can read."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]
