"""Toxicity scores from a factorization machine over hashed terms.

Terms are whole words and the byte n-grams (of four and six bytes) inside words.  Besides a weight per
term, the machine learns a small vector per term; the product of two terms'
vectors is what their meeting in one text adds, such as an insult next to the
name of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.batches import joined, list_array, utf8
from starmetrics.llm.hashing import byte_values, word_hashes

TERM_BITS = 20
_IN_WORD = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
_WORDS = byte_values(_IN_WORD)
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def terms(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a text and the byte at which each starts, repeats included."""
    starts, _, words = word_hashes(buffer, _WORDS)
    b = _FOLD[buffer]
    fours = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    inside = _IN_WORD[b]
    inside_four = inside[:-3] & inside[1:-2] & inside[2:-1] & inside[3:]
    found, at = [(words >> np.uint64(64 - TERM_BITS)).astype(np.uint32)], [starts]
    for codes, whole in ((fours, inside_four),
                         (fours[:-2] * np.uint32(0x85EBCA6B) ^ fours[2:], inside_four[:-2] & inside_four[2:])):
        whole = np.flatnonzero(whole)
        found.append((codes[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - TERM_BITS))
        at.append(whole)
    return np.concatenate(found), np.concatenate(at)


def _distinct(texts: list[bytes], known: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: how many they are, and text and term of each distinct known term."""
    for _, offsets, buffer in joined(texts):
        found, at = terms(buffer)
        if known is not None:
            keep = known[found]
            found, at = found[keep], at[keep]
        text_of = np.searchsorted(offsets, at, side="right") - 1
        pairs = np.unique(text_of << TERM_BITS | found.astype(np.int64))
        yield len(offsets) - 1, pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass
class FactorizationMachine:
    """index: column of each hashed term, or -1; bias, weights and factors of the columns."""

    index: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        out = []
        for n, text_of, term in _distinct(texts, self.index >= 0):
            column = self.index[term]
            linear = np.bincount(text_of, self.weights[column], n)
            pairs = np.zeros(n)
            for v in self.factors.T:
                pairs += np.bincount(text_of, v[column], n) ** 2 - np.bincount(text_of, v[column] ** 2, n)
            out.append(1 / (1 + np.exp(-(self.bias + linear + pairs / 2))))
        return np.concatenate(out) if out else np.zeros(0)


def fit(documents: list[np.ndarray], toxic: np.ndarray, columns: int = 1024, rank: int = 4,
        steps: int = 300, penalty: float = 1e-3) -> FactorizationMachine:
    """Fit on the distinct terms of each document.

    The machine works on the terms that tell the classes apart most clearly: a
    term has to be far more frequent in one class than chance allows.
    """
    y, n = toxic.astype(np.float64), len(toxic)
    size = 1 << TERM_BITS
    seen = np.zeros((2, size))
    for terms_of, label in zip(documents, toxic):
        seen[int(label), terms_of] += 1
    share = y.mean() if n else 0.0
    total = seen.sum(axis=0)
    spread = np.sqrt(np.maximum(total * share * (1 - share) * (1 - total / max(n, 1)), 1e-9) + 0.25)
    surprise = np.abs(seen[1] - total * share) / spread
    chosen = np.argsort(-surprise, kind="stable")[:columns]
    chosen = chosen[surprise[chosen] > 4]
    index = np.full(size, -1, np.int32)
    index[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.float32)
    for row, terms_of in zip(x, documents):
        column = index[terms_of]
        row[column[column >= 0]] = 1
    rng = np.random.default_rng(0)
    bias = np.log((share * n + 1) / ((1 - share) * n + 1))
    w, v = np.zeros(len(chosen), np.float32), rng.normal(0, 0.01, (len(chosen), rank)).astype(np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (w, v)]
    for step in range(1, steps + 1 if len(chosen) else 1):
        xv = x @ v
        margin = bias + x @ w + ((xv ** 2).sum(axis=1) - x @ (v ** 2).sum(axis=1)) / 2
        error = ((1 / (1 + np.exp(-margin)) - y) / n).astype(np.float32)
        pull = x.T @ error
        gradients = (pull + penalty * w, x.T @ (error[:, None] * xv) - pull[:, None] * v + penalty * v)
        bias -= 0.5 * float(error.sum())
        for p, g, (m, s) in zip((w, v), gradients, moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(index, bias, w.astype(np.float64), v.astype(np.float64))


def train(docs: DataFrame, labelled: DataFrame, max_documents: int = 8000) -> FactorizationMachine:
    """Fit on at most ``max_documents`` labelled documents, the first by a hash of their id.

    ``labelled`` holds ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn
    from.  The bound keeps the sample small enough for one process; the tasks
    send only each document's distinct hashed terms.
    """
    sample = (labelled.select("doc_id", F.col("toxic").cast("int")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_distinct(utf8(batch.column(2))))
            if parts:
                lengths = np.concatenate([np.bincount(text_of, minlength=n) for n, text_of, _ in parts])
                found = np.concatenate([term for _, _, term in parts]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), list_array(found, lengths)],
                                                 names=["doc_id", "toxic", "terms"])

    table = texts.mapInArrow(distinct, "doc_id bigint, toxic int, terms array<int>").toArrow().sort_by("doc_id")
    documents = [row.values.to_numpy() for chunk in table["terms"].chunks for row in chunk]
    return fit(documents, table["toxic"].to_numpy())


def score(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3, id_col: str = "doc_id") -> DataFrame:
    """Toxicity of every whole text: the id, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Null and empty texts have no terms and get the score of the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = sent.value.scores(utf8(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(s), pa.array((s >= threshold).astype(np.int32))],
                                             names=[id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(predict, f"`{id_col}` {kind}, score double, predicted int")
