"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag has a label. Every passage
is encoded by which letters follow each other in its words and how often kinds of
characters do, then by a hidden layer. Gated attention decides how much each passage counts, and the weighted sum
of the passages gives the document's score. All layers are learned together from
the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.shingles import text_blocks

PASSAGE_BYTES = 1000
#: Texts are encoded in blocks of about this many bytes. Short texts are a passage each, with all its features.
BLOCK_BYTES = 1 << 16
#: Labelled documents the model is fitted on at most, picked by a hash of their id, and
#: passages of each, spread evenly over it. Scores always use all passages.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 6000, 64
HIDDEN, ATTENTION = 24, 12
#: Weight of pairs of letters beside that of kinds of characters, of which there are fewer.
LETTER_WEIGHT = 0.25

_KINDS = ["\n", " ", "\t\r\v\f", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "|",
          "'\"`", "()[]{}", "-:;/", "#$%&*+=@~^_\\<>"]
_KIND = np.full(256, len(_KINDS), np.int64)  # the last kind: bytes of other characters, and control characters
for _k, _members in enumerate(_KINDS):
    _KIND[list(_members.encode())] = _k
_N = len(_KINDS) + 1
_LETTER = np.full(256, 26, np.int64)  # a letter's place in the alphabet, whatever its case
_LETTER[97:123] = _LETTER[65:91] = np.arange(26)
_WIDTH = _N * _N + 26 * 26


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block of texts, and the first passage of each text.

    An empty text has one passage of zeros.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.cumsum(counts) - counts
    features = np.zeros((counts.sum(), _WIDTH), np.float32)
    if len(data):
        within = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        passage = np.repeat(first, sizes) + within // PASSAGE_BYTES
        follows = within[1:] > 0
        for codes, size, start, weight in ((_KIND[data], _N, 0, 1), (_LETTER[data], 26, _N * _N, LETTER_WEIGHT)):
            pair = (passage[1:] * size + codes[:-1]) * size + codes[1:]
            pair = pair[follows & (codes[:-1] < size) & (codes[1:] < size)]
            found = np.bincount(pair, minlength=len(features) * size * size).reshape(len(features), size * size).astype(np.float32)
            features[:, start:start + size * size] = weight * np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))
    return features, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, the attention and the output."""

    mean: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.weights, np.diff(np.append(first, len(features)))
        hidden = np.tanh((features - self.mean) @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        scores = (content * gate) @ w["attention"]
        scores = np.exp(scores - np.repeat(np.maximum.reduceat(scores, first), counts))
        attention = scores / np.repeat(np.add.reduceat(scores, first), counts)
        document = np.add.reduceat(hidden * attention[:, None], first)
        return {"hidden": hidden, "content": content, "gate": gate, "attention": attention, "document": document,
                "score": _sigmoid(document @ w["output"] + w["output_bias"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, x, counts = self.weights, self.forward(features, first), np.diff(np.append(first, len(features)))
        error = (x["score"] - labels) / len(labels)
        to_document = np.repeat(np.outer(error, w["output"]), counts, axis=0)
        to_hidden = to_document * x["attention"][:, None]
        pull = (to_document * x["hidden"]).sum(axis=1)
        average = np.add.reduceat(pull * x["attention"], first)
        to_score = x["attention"] * (pull - np.repeat(average, counts))
        gated = np.outer(to_score, w["attention"])
        to_content = gated * x["gate"] * (1 - x["content"] ** 2)
        to_gate = gated * x["content"] * x["gate"] * (1 - x["gate"])
        to_hidden = (to_hidden + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - x["hidden"] ** 2)
        return {"encode": (features - self.mean).T @ to_hidden, "encode_bias": to_hidden.sum(axis=0),
                "content": x["hidden"].T @ to_content, "gate": x["hidden"].T @ to_gate,
                "attention": (x["content"] * x["gate"]).T @ to_score, "output": x["document"].T @ error,
                "output_bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.004) -> QualityModel:
    """Learn from one array of passage features for each document, by Adam with weight decay."""
    rng = np.random.default_rng(7)
    width = _WIDTH
    shapes = {"encode": (width, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
              "attention": (ATTENTION,), "output": (HIDDEN,), "output_bias": (1,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in shapes.items()}
    weights["encode"] *= 8  # features are small
    model = QualityModel(np.concatenate(bags).mean(axis=0) if bags else np.zeros(width), weights)
    mean, square, step = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(3))
    step = 0
    for _ in range(epochs if bags else 0):
        order = rng.permutation(len(bags))
        for start in range(0, len(bags), batch):
            chosen = order[start:start + batch]
            counts = np.array([len(bags[i]) for i in chosen])
            found = model.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum(counts) - counts, labels[chosen])
            step += 1
            for k, g in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] -= rate * (mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                                      + 0.001 * weights[k])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        label: str = "quality", most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their id.

    Rows with a null label or id are passed over, and of labels that share an id
    the smallest counts. Without any labelled document every score is a half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.min(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64(doc_id), doc_id).limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0), BLOCK_BYTES):
                features, first = encode_passages(data, offsets)
                parts = [x[::-(-len(x) // TRAINING_PASSAGES)].astype(np.float16).tobytes() for x in np.split(features, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, len(parts)), batch.column(2).slice(row, len(parts)), pa.array(parts, pa.binary())],
                    names=["id", "label", "bag"])

    rows = (docs.select(text, doc_id).join(F.broadcast(chosen), doc_id)  # at most ``most`` ids
            .select(text, F.col(doc_id).cast("string"), F.col("_label").cast("double"))
            .mapInArrow(run, "id string, label double, bag binary").collect())
    rows.sort(key=lambda row: (row["id"], row["bag"]))
    bags = [np.frombuffer(row["bag"], np.float16).reshape(-1, _WIDTH).astype(np.float32) for row in rows]
    return fit(bags, np.array([row["label"] for row in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of whole texts; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.forward(*encode_passages(data, offsets))["score"] for _, data, offsets in text_blocks(texts, BLOCK_BYTES)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)


def drop_low_quality(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more."""
    return docs.where(quality_score(F.col(text), model) >= least)
