"""Near-duplicate groups against a comparison of all pairs."""

import os
import random

import pytest

from farebox.llm import near_duplicates as near
from farebox.llm.components import components
from farebox.llm.corpus import read_table


def _brute(docs):
    """doc_id -> (n_shingles, smallest linked id), by comparing every two documents."""
    sets = {}
    for i, text in docs:
        table = {c: c + 32 for c in range(65, 91)} | {c: 32 for c in range(9, 14)}
        words = [w for w in (text or "").translate(table).split(" ") if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids, holders = sorted(sets), {}
    for i in ids:
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    for i in ids:
        for j in {j for s in sets[i] for j in holders[s] if j > i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def _found(docs_df):
    rows = near.near_duplicates(docs_df).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, scale):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "documents")
    assert _found(docs) == _brute([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])


def test_drifting_copies_and_odd_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows, text = [], [word() for _ in range(300)]
    for i in range(60):  # a chain of copies: the ends have nothing in common
        rows.append((i, " ".join(text)))
        for _ in range(3):
            text[rng.randrange(300)] = word()
    rows += [(100, "One two"), (101, "ONE\ttwo "), (102, "one two three"), (103, None), (104, ""), (105, " \n"),
             (106, "É a"), (107, "é a"), (108, "x " * 100_000), (109, "x " * 50_000), (100, "One two")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component_id int")
    assert _found(docs) == _brute(rows)
    kept = near.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert _found(docs.limit(0)) == {}


def test_copies_around_one_text(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + rng.choice("abcdefgh")
    base = [word() + word() for _ in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 500):  # most are too far from one another, some only meet a copy with the same change
        text = list(base)
        for _ in range(rng.randrange(1, 7)):
            at = rng.randrange(len(text))
            text[at:at + rng.choice((0, 1, 1, 2))] = rng.choice(([], [word()], [word()], [word(), word()]))
        if i % 5 == 0:
            text = text[:rng.randrange(90, 150)]
        rows.append((i, " ".join(text)))
    want = _brute(rows)
    assert len({component for _, component in want.values()}) > 20
    assert _found(spark.createDataFrame(rows, "doc_id long, text string")) == want


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 200), (200, 150), (7, 7), (300, 300)] + [(400, k) for k in range(401, 480)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(51)} | {100: 100, 200: 100, 150: 100} | {k: 400 for k in range(400, 480)}
