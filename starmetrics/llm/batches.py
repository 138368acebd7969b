"""Text columns of Arrow batches as joined byte buffers, for vectorised scans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

JOINED_BYTES = 1 << 18


def use_small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Let the session send at most this many rows at a time to Python.

    Spark's default of 10,000 suits short rows; with whole documents, a batch and
    its copies take hundreds of megabytes of every executor.  A lower setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def plainly_named(docs: DataFrame) -> DataFrame:
    """The same columns; those that text operators do not use get names that clash with nothing."""
    used = ("doc_id", "text", "n_chars")
    return docs.toDF(*[c if c in used else f"column{i}" for i, c in enumerate(docs.columns)])


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [t or b"" for t in texts.cast(kind).to_pylist()]


def joined(texts: list[bytes], limit: int = JOINED_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts, each followed by a line feed, as one buffer.

    Yields the index of the run's first text, the offset of every text (and the
    end of the last), and the bytes.  A text above the limit is a run of its own.
    """
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield _run(texts, first, i)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield _run(texts, first, len(texts))


def _run(texts: list[bytes], first: int, last: int) -> tuple[int, np.ndarray, np.ndarray]:
    part = texts[first:last]
    offsets = np.zeros(len(part) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in part], out=offsets[1:])
    return first, offsets, np.frombuffer(b"\n".join(part) + b"\n", np.uint8)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column whose rows take the next lengths[i] of the values."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
