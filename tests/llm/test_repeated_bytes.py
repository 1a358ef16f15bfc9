"""Suffixes, spans and kept bytes against plain versions. All texts are made up."""

import random

import numpy as np

from farebox.llm import repeated_bytes as repeated


def removed_plainly(docs, least):
    """What is left of each text, looking at every string in turn."""
    seen, out = set(), {}
    for i, text in sorted({(i, t or "") for i, t in docs if i is not None}):
        body = text.encode()
        gone = np.zeros(len(body), bool)
        for a in range(len(body) - least + 1):
            if body[a:a + least] in seen:
                gone[a:a + least] = True
            seen.add(body[a:a + least])
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out[i] = len(body), int(gone.sum()), spans, bytes(np.frombuffer(body, np.uint8)[~gone])
    return out


def test_sorted_suffixes_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"\0ab\xff") for _ in range(rng.randint(1, 80)))
        data = np.frombuffer(text, np.uint8)
        order = repeated.sorted_suffixes(data, 100)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = repeated.common_prefixes(data, order, 12)
        for k in range(1, len(text)):
            one, two = ((text[order[j]:] + b"\0" * 12)[:12] for j in (k - 1, k))
            assert shared[k] == next((i for i in range(12) if one[i] != two[i]), 12)


def test_pieces_hold_every_string_once():
    rng = random.Random(2)
    pieces, keys = repeated.Pieces(8), {}
    for _ in range(50):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 60))) for _ in range(5)]
        held = []
        for p in pieces.cut(texts).itertuples():
            strings = [texts[p.text][a:a + 8] for a in range(p.start, p.start + p.strings)]
            assert len(set(strings)) == len(strings) and {keys.setdefault(s, p.key) for s in strings} == {p.key}
            held += [(p.text, p.start + i) for i in range(p.strings)]
        assert sorted(held) == [(k, a) for k, t in enumerate(texts) for a in range(len(t) - 7)]


def made_up_rows():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared, line = text(300), text(120)
    docs = [(i, text(rng.choice([0, 50, 99, 100, 101, 400]))) for i in range(40)]
    docs += [(100 + i, text(200) + shared[i:250 + i] + text(50)) for i in range(12)]
    docs += [(200 + i, text(30) + line + text(30) + line) for i in range(60)]
    docs += [(300 + i, docs[i + 45][1]) for i in range(5)]
    docs += [(-5, shared), (400, "x " * 70_000), (401, "x" * 900), (402, None), (403, ""), (404, text(70_000) + line)]
    return docs + [docs[45], docs[46], (None, shared)]


def test_without_repeated_bytes(spark, monkeypatch):
    docs = made_up_rows()
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, begin int")
    right = removed_plainly(docs, repeated.LEAST_BYTES)
    for most in (repeated.MOST_PIECES, 5):  # with few pieces allowed, strings around common anchors go their own way
        monkeypatch.setattr(repeated, "MOST_PIECES", most)
        monkeypatch.setattr(repeated, "SORTED_BYTES", 20_000)
        got = repeated.without_repeated_bytes(table).collect()
        assert len(got) == len(docs) - 1
        for r in got:
            removed = sum(s["end"] - s["begin"] for s in r["removed"])
            assert (r["n_bytes"], removed, len(r["removed"]), bytes(r["kept"])) == right[r["doc_id"]], r["doc_id"]
    assert repeated.without_repeated_bytes(table.limit(0)).count() == 0
