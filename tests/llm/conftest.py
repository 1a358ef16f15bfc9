"""Small frames shared by the corpus tests."""

import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql():
    """Run DuckDB SQL over the corpus tables of one scale; returns column names and rows."""

    def run(sql, scale):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        con = duckdb.connect()
        for name in ("documents", "pages", "labels", "embeddings"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cursor = con.execute(sql)
        return [c[0] for c in cursor.description], cursor.fetchall()

    return run
