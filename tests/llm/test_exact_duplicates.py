"""Exact copies against SQL over the tables, and odd rows by hand."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.llm import exact_duplicates as exact


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, corpus_sql, scale):
    got = exact.copies_of_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    columns, rows = corpus_sql(exact.COPIES_OF_DOCUMENTS_SQL, scale)
    assert got.columns == columns
    assert sorted(map(tuple, got.collect())) == sorted(rows)


ROWS = [(1, "a b"), (2, "a  b"), (3, "ab\t\n"), (4, "A b"), (5, ""), (6, None), (7, " \x0b\x0c\r"),
        (8, "a\u00a0b"), (None, "ab"), (9, "zz"), (9, "zz"), (10, "long " * 50_000)]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x", True) for r in rows], "doc_id long, text string, key string, kept boolean")


def test_odd_rows(spark):
    got = {r["doc_id"]: r for r in exact.exact_copies(_docs(spark)).collect()}
    assert {i: got[i]["keep_id"] for i in got} == {1: 2, 2: 2, 3: 2, 4: 4, 5: 7, 6: 7, 7: 7, 8: 8, 9: 9, 10: 10}
    assert got[1]["group_size"] == 3 and got[9]["group_size"] == 2 and got[6]["group_size"] == 3
    kept = exact.without_exact_copies(_docs(spark))
    assert kept.columns == ["doc_id", "text", "key", "kept"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 7, 8, 9, 10]
    assert exact.exact_copies(_docs(spark, [])).count() == 0


def test_texts_that_share_a_hash_stay_apart(spark):
    clash = exact.exact_copies(_docs(spark), group_key=lambda sha: F.substring(sha, 1, 0)).collect()
    plain = exact.exact_copies(_docs(spark)).collect()
    assert sorted(map(tuple, clash)) == sorted(map(tuple, plain))
