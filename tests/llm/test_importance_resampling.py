"""Weights, scores and ranks against a plain recount of the same small tables. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from farebox.llm import importance_resampling as resampling


def plainly(docs, target, percent, least_words, longest, buckets, seed=2024):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in found]

    rows = [(i, *features(text)) for i, text in docs if i is not None]
    have, want = Counter(b for r in rows for b in r[2]), Counter(b for _, text in target for b in features(text)[1])
    total, wanted = have.total(), want.total()
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (total + buckets) / ((have[b] + 1) * (wanted + buckets))))
    out = []
    for i, words, found in rows:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), words])
    best = sorted((r for r in out if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    best = best[:percent * len(best) // 100]
    return sorted((*r[:4], next((k for k, b in enumerate(best, 1) if b is r), None)) for r in out)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeXYZéß9") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--", "\u0000"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 3, 19, 20, 40, 400]))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "Wort " * 60_000), (5, docs[5][1]), (6, docs[9][1])]
    return docs, [(i, text(30)) for i in range(20)] + [(77, None)]


def test_as_counted_plainly(spark):
    docs, target = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in docs] + [(None, "no id", "x", 1)],
                                  "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame(target, "item_id long, text string")
    ordered = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[:4], r[4] or 0))
    for longest, percent in ((1, 10), (3, 45)):
        got = resampling.resample(table, wanted, percent, 20, longest, 500)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {t for _, t in got.dtypes} == {"bigint"}
        assert ordered(got.collect()) == ordered(plainly(docs, target, percent, 20, longest, 500))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two " * 20)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, none, percent=100).collect()] == [1]
