"""Each query that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from docpool.plans import catalog
from docpool.plans.reference_sql import reference_sql

from .conftest import normalize

TABLES = ["ad_posts", "raw_ad_lines", "ad_weights", "ad_vectors", "word_vectors", "embeddings"]
SQL = reference_sql()


def duck_rows(data_dir, sql, places):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    return sorted((normalize(tuple(r), places) for r in rel.fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(catalog, name)(spark, data_dir)
    got = sorted((normalize(tuple(r), 6) for r in df.collect()), key=repr)
    want = duck_rows(data_dir, SQL[name], 6)
    assert len(got) == len(want)
    assert got == want
