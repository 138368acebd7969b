"""Token pieces, packing and word-piece counts."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from starmetrics.llm.packing import encode, encoder, pack, plan_sequences, read_ranks
from starmetrics.llm.token_counts import WORD, WORD_END, LongestMatch, count_tokens, read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "It's 42 naïve cafés…", "a" * 5000, "word " * 3000, "\n\n  x\t\ty ", "日本語 ½ ² Ⅷ <|endoftext|>", "short", "short",
         "a <|endoftext|><|endoftext|>  b<|endoftext|> \n<|endoftext|", "  <|endoftext|>  "]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id bigint, text string, length string")


def test_pieces_hold_the_tokens_and_fill_sequences_without_gaps(spark):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = pack(docs(spark)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (piece, at) and (piece == 0 or r.length == 2048)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len(by_sequence) == -(-sum(r.length for r in rows) // 2048)
    assert pack(docs(spark, [])).count() == 0


def test_very_long_white_space_has_the_tokens_of_the_tokenizer():
    tokenizer, encoding = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), encoder(read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"))
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b  c", "x  " + " \t" * 60_000 + " word \n" + " " * 100_000 + "<|endoftext|> "):
        assert encode(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_plans_use_every_piece_and_few_sequences():
    rng = random.Random(2)
    for n, longest in ((1, 10), (30, 100), (500, 100), (5000, 60)):
        counts = Counter(rng.randint(1, longest) for _ in range(n))
        plan = plan_sequences(counts, 100)
        used = Counter()
        for lengths, times in plan:
            assert sum(lengths) <= 100
            used.update({length: k * times for length, k in Counter(lengths).items()})
        assert used == counts
        pieces = sum(k * length for length, k in counts.items())
        longer = sum(k for length, k in counts.items() if length > 50)
        assert sum(times for _, times in plan) <= 1.03 * max(-(-pieces // 100), longer) + 1


def greedy(word, vocabulary):
    n = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        n, at = n + 1, end
    return n


def test_automaton_equals_greedy_matching():
    for pieces in ({"a", "ab", "bc", "abcdx", "b", "cd"}, {"abc", "a", "b", "cab"}, {"aa", "aaaab", "a"}):
        automaton = LongestMatch(pieces)
        for n in range(7):
            for word in map("".join, itertools.product("abcdx", repeat=n)):
                assert automaton.count(word) == greedy(word, pieces), word


def test_token_counts(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    vocabulary = set(read_vocabulary(path))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs(spark), path).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall((text or "").lower())
        pieces = sum(greedy(w.encode().decode("latin-1") + WORD_END, vocabulary) for w in words)
        assert got[i] == (len(words), pieces)
