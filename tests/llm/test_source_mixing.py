"""Target shares are met where they can be, and odd rows have a defined place."""

import random
from collections import Counter

import pytest

from farebox.llm import source_mixing as mixing

SCHEMA = "doc_id long, text string, source string, lang string, tokens int"


def test_shares_and_draws(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(5, 40), rng.choice(["hot", "hot", "hot", "a", "b", "c"]),
             rng.choice(["en", "en", "de"]), 0) for i in range(6000)]
    got = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), {"source": 0.4, "lang": 0.6, "topic": 1.0}).collect()
    assert len(got) == len(rows)
    for dimension, value, share in (("source", "hot", 0.4), ("lang", "en", 0.6)):
        for weight in (lambda r: r["tokens"] * r["probability"], lambda r: r["tokens"] * r["drawn"]):
            total = Counter()
            for r in got:
                total[r[dimension]] += weight(r)
            assert total[value] / total.total() == pytest.approx(share, abs=0.03)
    assert max(r["probability"] for r in got) == pytest.approx(1)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (2, "", "a", "en", 1), (2, "", "a", "en", 1), (3, "x " * 90_000, "a", "en", 1),
            (None, "x", "a", "en", 1), (4, "Licensed under terms", "b", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_documents(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 2, 2, 3, 4]
    assert {r["topic"] for r in got if r["doc_id"] == 4} == {"licensing"}
    assert all(0 <= r["probability"] <= 1 for r in got)
    assert mixing.draw_mix(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tokens, ceiling, shares", [
    ([60, 24, 16], 0.4, [0.4, 0.36, 0.24]), ([60, 24, 10, 6], 0.3, [0.3, 0.3, 0.25, 0.15]),
    ([60, 24, 16], 0.25, [1 / 3] * 3), ([90, 4, 3, 3], 0.25, [0.25] * 4), ([5], 0.25, [1.0])])
def test_no_share_exceeds_the_ceiling(spark, tokens, ceiling, shares):
    cells = spark.createDataFrame([(str(i), n) for i, n in enumerate(tokens)], "source string, tokens long")
    got = {r["value"]: r["share"] for r in mixing.capped_shares(cells, "source", ceiling).collect()}
    assert [got[str(i)] for i in range(len(tokens))] == pytest.approx(shares)
