"""Language and toxicity models: held-out accuracy on the sample tables, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from starmetrics.llm import language, toxicity
from starmetrics.llm.queries import languages, toxicity_scores

FOLDER = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.1"
ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "é"), (None, "the"), (6, "the and of " * 50_000), (6, "the and of " * 50_000)]


def test_languages_of_held_out_documents(spark):
    truth = spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang")
    rows = languages(spark, FOLDER).join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_held_out_documents(spark):
    truth = spark.read.parquet(f"{FOLDER}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, FOLDER).join(truth, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.7
    assert sum(r.predicted for r in clean) / len(clean) < 0.01
    above = sum((t.score > c.score) + (t.score == c.score) / 2 for t in toxic for c in clean)
    assert above / len(toxic) / len(clean) > 0.95


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in ODD], "doc_id bigint, text string, score double, lang string")


def test_odd_texts(spark, odd):
    labelled = spark.createDataFrame([(4, "fr", 1), (6, "en", 0), (6, None, None), (None, "en", 1)],
                                     "doc_id bigint, lang string, toxic int")
    model = language.train(odd, labelled)
    got = [(r.doc_id, r.lang_pred) for r in language.identify(odd, model).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "und"), (2, "und"), (3, "und"), (4, "fr"), (None, "en"), (6, "en"), (6, "en")], key=str)
    assert language.keep_identified(odd, model).count() == 4
    scores = toxicity.score(odd, toxicity.train(odd, labelled)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


def test_nothing_to_learn_from(spark, odd):
    model = language.train(odd.limit(0), odd.limit(0))
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, unlabelled, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 6, 6]
    machine = toxicity.train(odd, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score(odd, machine).count() == len(ODD)
    assert toxicity.score(odd.limit(0), machine).count() == 0


def test_pairs_of_terms_count():
    """Made-up texts in which only the meeting of two words is toxic."""
    texts = [b"grue", b"blor", b"grue blor", b"calm"] * 60
    toxic = [0, 0, 1, 0] * 60
    documents = [terms for _, text_of, term in toxicity._distinct(texts)
                 for terms in [term[text_of == i] for i in range(len(texts))]]
    import numpy as np
    machine = toxicity.fit(documents, np.array(toxic), steps=600)
    alone, met = machine.scores([b"grue", b"grue blor"])
    assert alone < 0.3 < met
