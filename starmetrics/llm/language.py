"""Language identification with a string kernel.

Two texts are as alike as the share of their byte n-grams (one to three bytes,
present or absent) that they have in common.  Nystroem landmarks turn this
kernel into a small feature space, in which one ridge regression per language
is fitted.  As the kernel is linear in the n-grams present, scoring a batch of
texts is one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.batches import utf8

GRAM_BITS = 14
_ROWS = 32
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_FOLD = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else b
                  for b in range(256)], np.uint32)
UNDETERMINED = "und"


def gram_ids(text: bytes) -> np.ndarray:
    """Hashed ids, repeats included, of the n-grams of one to three bytes of a text.

    A-Z count as a-z, and signs and white space as blanks.
    """
    b = _FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    pairs = b[:-1] | b[1:] << np.uint32(8)
    threes = pairs[:-1] | b[2:] << np.uint32(16)
    codes = np.concatenate([b, pairs | np.uint32(1 << 24), threes | np.uint32(2 << 24)])
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def presence(texts: list[bytes]) -> np.ndarray:
    """One row per text with 1 for each n-gram present, scaled to length 1."""
    out = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
    for row, text in zip(out, texts):
        row[gram_ids(text)] = 1
    return out / np.sqrt(out.sum(axis=1, keepdims=True))


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; texts without letters are undetermined."""
        names, scores = [], []
        for i in range(0, len(texts), _ROWS):
            part = texts[i:i + _ROWS]
            margins = presence(part) @ self.weights
            best = margins.argmax(axis=1)
            for text, k, m in zip(part, best.tolist(), margins.max(axis=1).tolist()):
                known = has_letter(text)
                names.append(self.languages[k] if known else UNDETERMINED)
                scores.append(min(max((m + 1) / 2, 0.0), 1.0) if known else 0.0)
        return names, scores


def fit_languages(texts: list[bytes], languages: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit one kernel ridge regression per language on the landmarks' feature space."""
    names = sorted(set(languages))
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    marks = presence([texts[i] for i in np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    to_features = marks.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    features = np.concatenate([presence(texts[i:i + _ROWS]) @ to_features for i in range(0, len(texts), _ROWS)]
                              ).astype(np.float64)
    # Languages count alike, however many texts each has.
    share = (1 / target.clip(0).sum(axis=0))[target.argmax(axis=1), None]
    gram = features.T @ (features * share) + ridge / len(texts) * len(names) * np.eye(features.shape[1])
    return LanguageModel(names, to_features @ np.linalg.solve(gram, features.T @ (target * share)).astype(np.float32))


def train(docs: DataFrame, labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, the first by a hash of their id.

    ``labelled`` holds ``doc_id`` and ``lang``, both not null, of the documents
    to learn from.  The bound keeps the sample small enough for one process.
    """
    known = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).where("doc_id is not null and lang is not null")
    # The hash range that twice as many ids of a language fall into keeps all others out of the shuffle;
    # the counts, like the model, have one row per language.
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    near = known.join(F.broadcast(counts), "lang").where(
        F.col("hash") / 2.0 ** 64 + 0.5 <= (2 * per_language + 100) / F.col("n"))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    sample = (near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
              .select("doc_id", "lang"))
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(sample), "doc_id").select("doc_id", "lang", "text").collect())
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((1 << GRAM_BITS, 1), np.float32))
    rows.sort(key=lambda r: (r.lang, r.doc_id))
    return fit_languages([r.text.encode() for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = sent.value.predict(utf8(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, all columns as they are, whose language can be told.

    A model that had no languages to learn from leaves every text with a letter.
    """
    learned = model.languages != [UNDETERMINED]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(batch.schema.names.index("text")))
            known = [n != UNDETERMINED for n in sent.value.predict(texts)[0]] if learned else map(has_letter, texts)
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
