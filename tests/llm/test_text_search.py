"""Near duplicates, repeated passages and benchmark leaks against brute force on small odd rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmetrics.llm.decontamination import find_benchmark_text, remove_benchmark_text
from starmetrics.llm.near_duplicates import drop_near_duplicates, least_difference, near_duplicate_groups, wide_sketch
from starmetrics.llm.repeats import remove_repeats, without_repeats

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, spans string, key int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents():
    """Made-up texts: copies, near copies, a shared passage, very long, empty, null and blank ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdéßñ") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    base = [word() for _ in range(120)]
    texts = [None, "", " \n\t", "one", "One", "two words", "\x00 $$$ ...", "x" * 700, "ab " * 300]
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = word()
        texts.append(" ".join(near))
    for _ in range(30):
        texts.append(" ".join(word() for _ in range(rng.randint(1, 40))) + " " + passage + " " + word())
    texts.append(" ".join(word() for _ in range(70_000)) + passage)
    texts += [texts[12], texts[12], texts[-1]]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = documents()
    rows.append(rows[20])  # the same row twice
    return spark.createDataFrame([(i, t, "en", len(t or ""), "a", 1) for i, t in rows], SCHEMA).repartition(5)


def linked(rows, n, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 50)])
def test_groups_equal_all_pairs(docs, n, percent):
    got = [tuple(r) for r in near_duplicate_groups(docs, n, percent / 100).collect()]
    expected = linked(documents(), n, percent)
    assert len(got) == docs.count()
    assert {i: rest for i, *rest in got} == {i: list(v) for i, v in expected.items()}


@pytest.mark.parametrize("size, other, shared", [(5, 5, 4), (900, 1100, 600), (5000, 5000, 3500), (20_000, 24_000, 12_000)])
def test_sketches_tell_large_sets_apart(size, other, shared):
    elements = np.random.default_rng(3).integers(0, 2**64, size + other, np.uint64)
    x, y = elements[:size], elements[size - shared:size + other - shared]
    differ = size + other - 2 * shared
    found = least_difference(wide_sketch(x), wide_sketch(y))
    assert found <= differ
    assert found > (size + other) / 9 or size < 10  # too many for a similarity of 0.8
    assert least_difference(wide_sketch(x), wide_sketch(x)) == 0


def test_one_document_of_each_group_stays(docs):
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    expected = {i for i, (_, c) in linked(documents(), 5, 80).items() if i == c}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)


def test_repeated_and_unnamed_rows_leave_one_of_each_group(spark):
    """Made-up texts."""
    a, b, c = ("one two three four five six", "red green blue black white grey", "up down left right in out")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (5, c), (7, None), (7, None)]
    frame = spark.createDataFrame([(i, t, "en", 0, "a", 1) for i, t in rows], SCHEMA).repartition(3)
    got = [(r.doc_id, r.text) for r in drop_near_duplicates(frame).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (2, c), (7, None), (7, None)], key=str)


def test_repeats_equal_brute_force(docs):
    seen, expected = set(), {}
    for i, t in documents():
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"x" * 100
            seen.add(data[p:p + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[i] = (len(data), len(data) - len(kept), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in without_repeats(docs).collect()} == expected


def test_a_task_needs_one_python_process(docs, capsys):
    remove_repeats(docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") > 3
    # Steps in Python with no shuffle or scan between them run side by side.
    assert not re.search(r"MapInArrow((?!Exchange|Scan).)*MapInArrow", plan, re.DOTALL)


def test_texts_without_repeats_keep_their_columns(docs, spark):
    clean = remove_repeats(docs)
    assert clean.schema == docs.schema and clean.count() == docs.count()
    assert all(r.n_chars == len(r.text or "") for r in clean.collect())
    unnamed = spark.createDataFrame([(None, "y" * 300, None, None, None, None)] * 2, SCHEMA)
    assert [r.text for r in remove_repeats(unnamed).collect()] == ["y" * 300] * 2


@pytest.mark.parametrize("max_bytes", [64 << 20, 200])
def test_benchmark_words_equal_brute_force(docs, spark, max_bytes):
    texts = dict(documents())
    items = [(7, " ".join(texts[60].split()[5:40]).upper()), (70, " ".join(texts[60].split()[20:60])), (8, "two, words!"),
             (9, None), (10, "..."), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w and item is not None else 0):
            windows[tuple(w[k:k + 10])].add(item)
    expected = {}
    for i, t in texts.items():
        w, hit, found = words(t), set(), set()
        for size in {len(g) for g in windows}:
            for k in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= items_here
        expected[i] = (len(w), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in find_benchmark_text(docs, benchmark, max_bytes=max_bytes).collect()}
    assert got == expected and sum(h > 0 for _, h, _ in got.values()) > 1
    clean = remove_benchmark_text(docs, benchmark, max_bytes=max_bytes)
    assert max_bytes > 200 or {tuple(r) for r in clean.collect()} == {tuple(r) for r in remove_benchmark_text(docs, benchmark).collect()}
    changed = {r.doc_id for r in clean.collect() if r.text != texts[r.doc_id]}
    assert changed == {i for i, (_, h, _) in expected.items() if h}
    whole = remove_benchmark_text(docs, benchmark, max_bytes=max_bytes, drop_documents=True)
    assert {r.doc_id for r in whole.collect()} == set(texts) - changed


@pytest.mark.parametrize("max_bytes", [64 << 20, 20])
def test_stages_keep_columns_of_any_name_and_type(spark, max_bytes):
    """Made-up texts: two near copies, and a passage that is also in the benchmark."""
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(1, {"k": 1}, passage, 1, "a"), (2, {"k": 2}, passage + " end", 2, "b"), (3, None, "other text " + passage[:150], 3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, _row map<string,int>, text string, `_key.x` int, _spans string").withColumn(
        "_hits", F.lit(1))
    benchmark = spark.createDataFrame([(1, passage[:90]), (2, "nothing of this is in any text")], "item_id bigint, text string")
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {1, 3}
    clean = remove_repeats(docs)
    assert clean.schema == docs.schema and {r.doc_id: r[3] for r in clean.collect()} == {1: 1, 2: 2, 3: 3}
    clean = remove_benchmark_text(docs, benchmark, max_bytes=max_bytes)
    assert clean.schema == docs.schema and {(r.doc_id, r._spans) for r in clean.collect()} == {(1, "a"), (2, "b"), (3, None)}
    assert all("word1 " not in r.text for r in clean.collect())


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (near_duplicate_groups(none), drop_near_duplicates(none), without_repeats(none), remove_repeats(none),
                   find_benchmark_text(none, benchmark), remove_benchmark_text(none, benchmark)):
        assert result.count() == 0
    assert find_benchmark_text(docs, benchmark).where("n_hit > 0").count() == 0
