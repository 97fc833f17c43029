"""Language identification and toxicity: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from churnkit.llm import language_id, toxicity
from churnkit.llm.sampling import held_out
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def texts(spark, sf_test):
    return spark.read.parquet(f"{sf_test}/documents.parquet")


@pytest.fixture(scope="module")
def network(texts):
    return language_id.learn(texts.where(~held_out(F.col("doc_id"))), steps=400)


def test_languages_of_held_out_documents(texts, network):
    unseen = texts.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    right = language_id.identify(unseen, network).join(unseen, "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert right.groupBy().avg().first()[0] > 0.95


def test_language_of_odd_rows(documents, network):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the " * 30_000), (4, "the " * 30_000)]
    out = [(r["doc_id"], r["lang_pred"]) for r in language_id.identify(documents(rows), network).collect()]
    assert sorted(out) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert language_id.identify(documents([]), network).count() == 0


def test_without_labelled_rows_no_language_is_claimed(documents):
    unlabelled = documents([(1, "the and of")])
    assert language_id.identify(unlabelled, language_id.learn(unlabelled)).first()["lang_pred"] == "und"


def test_gradients_match_finite_differences():
    net = language_id.ByteNetwork(["a", "b", "c"], filters=3, size=2)
    rng = np.random.default_rng(1)
    net.start(rng)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    rows, answers = rng.integers(1, 255, (5, 20)), np.array([0, 1, 2, 0, 1])
    loss = lambda: -net.log_probabilities(rows)[np.arange(5), answers].mean()
    for name, gradient in net.gradients(rows, answers).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = net.weights[name][at]
        net.weights[name][at] = kept + 1e-6
        above = loss()
        net.weights[name][at] = kept - 1e-6
        assert gradient[at] == pytest.approx((above - loss()) / 2e-6, rel=1e-3)
        net.weights[name][at] = kept


def test_toxicity_is_learnt_and_survives_disguise(spark, documents):
    # Insults and labels are made up for the test.
    rng = np.random.default_rng(3)
    plain = ["river", "stone", "window", "garden", "letter", "morning", "table", "cloud"]
    rows = [(i, " ".join(rng.choice(plain, 30)) + (" blorgtard" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    cases = {
        1: "a river and a BLORGTARD here",
        2: "a river and a bl0rgt4rd here",
        3: "a river and a blоrgtаrd here",  # Cyrillic о and а
        4: "a river and a stone",
        5: None,
        6: "",
    }
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents(list(cases.items())), model).collect()}
    assert all(scores[i] > 0.5 for i in (1, 2, 3)) and all(scores[i] < 0.3 for i in (4, 5, 6))
    spared = toxicity.ToxicityModel(model.weights, model.coefficients, ("blorgtard fern",))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents([(1, "a blorgtard fern grows")]), spared).collect()}
    assert scores[1] < 0.3


def test_toxicity_of_held_out_documents(spark, texts, sf_test):
    labels = spark.read.parquet(f"{sf_test}/labels.parquet")
    labelled = texts.join(labels, "doc_id")
    model = toxicity.learn(labelled.where(~held_out(F.col("doc_id"))))
    unseen = labelled.where(held_out(F.col("doc_id")))
    rows = toxicity.score(unseen, model).join(labels, "doc_id").select("toxic", "score").collect()
    assert np.mean([(r["score"] >= 0.3) == bool(r["toxic"]) for r in rows]) > 0.9


def test_without_toxic_labels_nothing_is_flagged(spark, documents):
    model = toxicity.learn(spark.createDataFrame([(1, "a b c", 0)], "doc_id long, text string, toxic int"))
    assert toxicity.score(documents([(1, "a b c")]), model).first()["score"] < 0.3
