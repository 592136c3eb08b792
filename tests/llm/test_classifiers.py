import itertools
import os

import numpy as np
import pytest

from crawlframe.llm import queries
from crawlframe.llm.factorization import FactorizationMachine, fit
from crawlframe.llm.language_id import codewords, fit_language_id, predict_language
from crawlframe.llm.toxicity import fit_toxicity, toxicity_scores


def test_linear_time_score_equals_sum_over_pairs():
    rng = np.random.default_rng(1)
    machine = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 3)))
    rows = [[1, 4, 7], [], [2], [0, 3, 5, 19]]
    bounds = np.cumsum([0, *map(len, rows)])
    scores = machine.scores(np.array(sum(rows, [])), bounds)
    for row, score in zip(rows, scores, strict=True):
        pairs = sum(machine.factors[i] @ machine.factors[j] for i, j in itertools.combinations(row, 2))
        margin = 0.3 + sum(machine.weights[i] for i in row) + pairs
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_learns_terms_that_count_only_together():
    rng = np.random.default_rng(2)
    first, second = rng.random(3000) < 0.5, rng.random(3000) < 0.5
    labels = (first & second).astype(float)
    rows = [[i for i, there in enumerate(pair) if there] for pair in zip(first, second, strict=True)]
    machine = fit(np.array(sum(rows, []), dtype=np.int32), np.cumsum([0, *map(len, rows)]), labels, 4, epochs=30)
    alone, other, both = machine.scores(np.array([0, 1, 0, 1]), np.array([0, 1, 2, 4]))
    assert alone < 0.5 and other < 0.5 and both > 0.9
    assert machine.factors[0] @ machine.factors[1] > 0


@pytest.mark.parametrize("same", [True, False])
def test_learns_pairs_of_terms_that_say_nothing_alone(same):
    rng = np.random.default_rng(3)
    there = rng.random((4000, 40)) < 0.5
    labels = ((there[:, 0] == there[:, 1]) == same).astype(float)
    features, bounds = np.nonzero(there)[1].astype(np.int32), np.cumsum([0, *there.sum(axis=1)])
    machine = fit(features, bounds, labels, 64)
    assert not machine.factors[2:].any()
    neither, first, second, both = machine.scores(np.array([0, 1, 0, 1]), np.array([0, 0, 1, 2, 4]))
    alike, apart = (neither, both), (first, second)
    assert min(alike if same else apart) > 0.7 and max(apart if same else alike) < 0.3


@pytest.mark.parametrize(
    ("job", "label", "least"), [(queries.score_toxicity, "toxic", 0.97), (queries.score_quality, "quality", 0.97)]
)
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = queries.read(spark, folder, "labels")
    rows = job(spark, folder)
    assert rows.count() == queries.read(spark, folder, "documents").count()
    held = rows.where("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held[label]).mean() >= least
    assert held.loc[held[label] == 1, "predicted"].mean() >= 0.85


def test_odd_rows_are_scored(spark):
    # Made-up insults.
    docs = [(i, "you grumblewort" if i % 3 == 0 else f"fine words {i % 7}", "x") for i in range(90)]
    docs = spark.createDataFrame([*docs, (100, None, "x"), (101, "", None), (None, "grumblewort", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == 93
    assert scores[None] > 0.5 and scores[0] > 0.5
    assert scores[100] == scores[101] < 0.5
    nothing = toxicity_scores(docs, fit_toxicity(docs, labels.where("false"))).toPandas()
    assert nothing["score"].between(0, 1).all()


def test_language_held_out_and_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = queries.read(spark, folder, "documents")
    rows = queries.identify_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = rows[rows["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.99
    model = fit_language_id(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "é"), (5, "→ …"), (None, "the and of")], "doc_id long, text string")
    found = {row.doc_id: row for row in predict_language(odd, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 5)] == ["und"] * 4
    assert found[4].lang_pred != "und" and found[None].lang_pred == "en"
    assert all(0 <= row.score <= 1 for row in found.values())
    untaught = predict_language(odd, fit_language_id(docs.where("false"))).collect()
    assert {row.lang_pred for row in untaught} == {"und"}


@pytest.mark.parametrize("classes", [1, 2, 4, 7, 30])
def test_codewords_differ(classes):
    code = codewords(classes)
    assert len({tuple(row) for row in code}) == classes
    if classes > 7:
        assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= code.shape[1] / 5
