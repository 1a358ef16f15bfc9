"""Toxicity and quality scores: held-out accuracy, disguises and odd rows.

All texts here are made up for the test.
"""

import os

import numpy as np
import pytest

from farebox.llm import compression_quality as quality
from farebox.llm import corpus, toxicity


def _held_out(spark, scored, label):
    labels = corpus.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "labels")
    rows = scored.filter("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    score, predicted, y = (np.array(c) for c in zip(*rows))
    ranks = score.argsort().argsort() + 1
    n = y.sum()
    return (ranks[y == 1].sum() - n * (n + 1) / 2) / (n * (len(y) - n)), (predicted == y).mean()


@pytest.mark.parametrize("query, label, auc, accuracy", [
    (toxicity.toxicity_of_documents, "toxic", 0.95, 0.97),
    (quality.quality_of_documents, "quality", 0.95, 0.95)])
def test_held_out_accuracy(spark, query, label, auc, accuracy):
    got = _held_out(spark, query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")), label)
    assert got[0] > auc and got[1] > accuracy, got


def test_folding_undoes_disguises():
    assert toxicity.fold("You 1D10T, a clоwn!") == " you idiot a clown "
    assert toxicity.fold("ｓｔｕｐｉｄ m0r0n") == " stupid moron "
    assert toxicity.fold("In 1984, 50 of 7!") == " in of "
    assert toxicity.fold("") == "  "


def test_exceptions_and_length():
    model = toxicity.ToxicityModel(((" trash ", 5.0), (" clow", 5.0)), coefficients=(-3.0, 1.0, 1.0))
    plain, literal, insult, prefix, diluted = model.scores(
        ["fine words", "the trash can", "what trash", "clowns all", "what trash " + "fine words " * 500])
    assert plain == literal < diluted < insult == prefix


@pytest.mark.parametrize("fit, score", [(toxicity.fit_toxicity, toxicity.toxicity_scores),
                                        (quality.fit_quality, quality.quality_scores)])
def test_odd_rows(spark, fit, score):
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "word " * 100_000, 0.5), (4, "tie", 0.5), (4, "tie", 0.5), (None, "x", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    few = spark.createDataFrame([(1, 1, 1), (4, 0, 0), (3, None, 7), (None, 1, 1), (4, 0, 0)], none.schema)
    for labels in (none, few):
        got = score(docs, fit(docs, labels)).collect()
        assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
        assert got[0]["score"] == got[1]["score"]
    assert score(docs.limit(0), fit(docs.limit(0), none)).count() == 0
    assert toxicity.without_toxic(docs, fit(docs, none)).count() == len(rows) if fit is toxicity.fit_toxicity else True


def test_long_texts_keep_their_quality():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(3000)]
    texts = lambda part, n, size: [" ".join(rng.choice(part, size)) for _ in range(n)]
    bad, good = words[:1500], words[1500:]
    model = quality.QualityModel(quality._dictionary(texts(bad, 400, 300)), quality._dictionary(texts(good, 400, 300)))
    short, long = model.differences(texts(bad, 1, 1500) + texts(bad, 1, 60_000))
    assert short < 0 and long < short / 2


def test_only_asked_entries_are_counted():
    """Made-up texts; the words of clean ones are not all kept."""
    clean, toxic = toxicity.count_entries(["plain words", "dreadful words"], np.array([0, 1]), of={" words ", " dreadful "})
    assert clean == {" words ": 1} and toxic == {" words ": 1, " dreadful ": 1}
