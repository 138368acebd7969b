"""Greedy word-piece counts with a linear longest-match automaton.

The vocabulary is a trie.  Each node has a failure link and the number of
pieces that leaving through it completes, so a word is counted in one pass over
its characters, without backtracking and without building its pieces.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
WORD_END = "Ā"
_KEPT_WORDS = 300_000


def byte_alphabet() -> dict[str, str]:
    """Printable stand-ins that byte-level vocabularies use, each mapped to chr(byte).

    Printable Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> list[str]:
    """Pieces of a byte-level vocabulary file whose word-final pieces end in ``</w>``.

    A piece is a string of chr(byte), with WORD_END where a word must end.
    """
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    alphabet, out = byte_alphabet(), []
    for piece in vocabulary:
        body, end = (piece[:-4], WORD_END) if piece.endswith("</w>") else (piece, "")
        if all(c in alphabet for c in body):
            out.append("".join(alphabet[c] for c in body) + end)
    return out


class LongestMatch:
    """Counts the pieces that greedy longest matching from the left cuts a string into."""

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                    is_piece.append(False)
            is_piece[node] = bool(piece)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if is_piece[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                popped, back = self.popped[parent], self.fail[parent]
                while back >= 0 and c not in self.next[back]:
                    popped, back = popped + self.popped[back], self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back][c], popped

    def count(self, text: str) -> int:
        """Number of pieces; 1, for the unknown piece, if greedy matching gets stuck."""
        step, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for c in text:
            while (to := step[node].get(c)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = to
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


class _WordCounts(dict):
    """Counts of the words met so far; refilled from the automaton, and emptied when full."""

    def __init__(self, automaton: LongestMatch):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        count = self[word] = self.automaton.count(word.encode().decode("latin-1") + WORD_END)
        return count


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id") -> DataFrame:
    """Words and greedy word pieces of every whole text.

    Texts are lower-cased and cut into runs of letters, single digits and runs
    of other signs; white space counts for nothing.  Returns one row per input
    row: the id, ``n_words`` and ``n_tokens``; both are 0 for a null or empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = None
        for batch in batches:
            pieces = pieces or _WordCounts(LongestMatch(sent.value))
            n_words, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                words = WORD.findall((text or "").lower())
                n_words.append(len(words))
                n_tokens.append(sum(map(pieces.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[id_col, "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(count, f"`{id_col}` {kind}, n_words bigint, n_tokens bigint")
