"""Source mixes, spelling forms and Merkle manifests against plain versions on small odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from starmetrics.llm.merkle import folded, manifest, row_digest, with_proofs
from starmetrics.llm.mixing import mixed_documents, source_mix
from starmetrics.llm.spelling import spelling_forms

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, `a.b` int"


def rows_of(texts, sources):
    return [(i, t, "en" if i % 3 else None, s, len(t or ""), 7, i) for i, (t, s) in enumerate(zip(texts, sources))]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of many lengths; one source has half of them, one a single row, one no words."""
    rng = random.Random(3)
    texts = [" ".join(["Wörter"] * int(min(rng.paretovariate(0.8) + 2, 900))) for _ in range(600)] + [None, "", " \n ", "eins\nzwei", "x " * 90_000]
    sources = [rng.choice(["a", "a", "a", "b", None, "Z", "é", "c"]) for _ in range(600)] + ["leer", "leer", "leer", "allein", "lang"]
    rows = rows_of(texts, sources)
    return spark.createDataFrame([*rows, rows[0], rows[0], rows[7]], SCHEMA).repartition(5)


def targets(totals):
    """Shares by weight; what is over a source's limit is dealt again until nothing is."""
    order = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while True:
        open_ = [s for s in order if s not in full]
        left = 1.5 * sum(totals.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * totals[s]]
        if not over:
            return {**full, **share}
        full.update({s: 2 * totals[s] for s in over})


def test_sources_meet_their_targets(docs):
    mix = source_mix(docs).collect()
    totals = Counter()
    for r in mix:
        totals[r.source] += r["size"]
    expected, taken = targets(totals), Counter()
    for r in mix:
        assert r.source_size == totals[r.source] and 0 <= r.repeats <= 2
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r["size"] * r.repeats
    assert len(mix) == docs.count()
    for source, total in totals.items():
        whole = total / 2 if source in ("allein", "lang") else 0  # a single document is taken once or twice
        assert abs(taken[source] - expected[source]) <= max(8, whole), source
    assert sorted(map(str, mix)) == sorted(map(str, source_mix(docs.repartition(3)).collect()))


def test_mixed_documents_are_whole_rows_repeated(docs):
    times = Counter()
    for r in source_mix(docs).collect():
        times[r.doc_id] += r.repeats
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +times


def test_mix_of_nothing(spark, docs):
    assert source_mix(docs.limit(0)).count() == 0
    assert {r.repeats for r in source_mix(docs.where("source = 'leer'")).collect()} <= {0, 1}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdeéÀstn") for _ in range(rng.randint(4, 11))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aabba"]
    words = []
    for w in base:
        for _ in range(6):
            i = rng.randrange(len(w))
            variant = rng.choice([w, w[:i] + w[i + 1:], w[:i] + rng.choice("abcé") + w[i + 1:], w[:i] + "e" + w[i:]])
            words += [variant] * rng.choice([1, 3, 3, 7, 20, 90])
    rng.shuffle(words)
    texts = [" ".join(w.upper() if i % 11 == 0 and w.isascii() else w for i, w in enumerate(words[k::40])) + ", 12_" for k in range(40)]
    found = spelling_forms(spark.createDataFrame([(t, "x") for t in [*texts, None, "", "..."]], "text string, word string"))

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, expected = {}, {}
    for w, n in counts.items():
        near = sorted((-m, o) for o, m in counts.items() if one_edit(w, o))
        forms[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        expected[w] = (forms[w], n, len(near), counts[forms[w]] if forms[w] else None)
    assert max(e[2] for e in expected.values()) > 1
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found.collect()} == expected
    for r in found.collect():
        root = r.word
        while forms[root]:
            root = forms[root]
        assert r.root == root


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree, and for each leaf the hashes beside its way there."""
    beside, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = range(a // 3 * 3, min(a // 3 * 3 + 3, len(nodes)))
            beside[i].append(("".join(nodes[k] for k in run if k < a), "".join(nodes[k] for k in run if k > a)))
        nodes, at = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [a // 3 for a in at]
    return nodes[0], beside


def test_manifest_equals_plain_trees(docs):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = defaultdict(list)
    for r in docs.collect():
        sources[r.source].append((r.doc_id, sha(*map(value, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sorted(sources[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = [(i, leaf, trees[s][0], root, tuple(path + above[k]))
                for k, s in enumerate(order) for (i, leaf), path in zip(sorted(sources[s]), trees[s][1])]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((p.left.hex(), p.right.hex()) for p in r.proof))
             for r in manifest(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_changed_rows_do_not_lead_to_the_root(docs):
    leaf, other = row_digest("doc_id", "text"), row_digest("doc_id", "lang")
    proved = with_proofs(docs.select("doc_id", "source", leaf.alias("leaf"), other.alias("root")))
    assert proved.where(folded("leaf", "proof") != proved.root).isEmpty()
    assert proved.where(folded(row_digest("doc_id"), "proof") == proved.root).isEmpty()
    assert with_proofs(docs.limit(0).select("doc_id", "source", leaf.alias("leaf"))).isEmpty()
    one = with_proofs(docs.where("source = 'allein'").select("doc_id", "source", leaf.alias("leaf"))).first()
    assert one.root == one.subroot == one.leaf and one.proof == []
