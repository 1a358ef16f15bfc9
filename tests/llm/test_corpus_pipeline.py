"""The stages run one after the other on what was kept before."""

import os

import corpus_pipeline
from farebox.llm.corpus import read_table


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "token_ids", "decoded"]
    ids = [r["doc_id"] for r in encoded.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and docs.count() / 4 < len(ids) < docs.count()


def test_near_copies_from_four_fifths_on(spark):
    """Texts made up for the test: 200 words, of which the copies have four (0.81 similar) or five (0.77) replaced."""
    rows = []
    for i in range(30):
        text = [f"w{i}x{k}" for k in range(200)]
        copy = [f"new{i}" if k % 40 == 20 and k < 40 * (4 + i % 2) else w for k, w in enumerate(text)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(copy))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(60) if i % 4 != 1}
