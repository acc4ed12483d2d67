"""Streams that stop, go on, or start anew over the same output."""

import datetime as dt
import os

import pytest
from pyspark.errors.exceptions.base import StreamingQueryException

from docpool.operators.versions import VersionedTable
from docpool.plans import catalog
from docpool.streaming import jobs as S

SCHEMA = "ad_id bigint, posted_at timestamp, advertiser_id bigint, lang string, body string"


@pytest.fixture()
def feed(spark, tmp_path):
    """A folder of arriving ads, and a function that adds one file of them."""
    folder = str(tmp_path / "in")

    def add(*rows):
        ads = [(i, None, 1, "en", body) for i, body in rows]
        spark.createDataFrame(ads, SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    def stream():
        return S.read_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema, max_files=1)

    return add, stream


def ids(spark, out):
    return sorted(r.ad_id for r in spark.read.parquet(out).collect())


def test_restart_goes_on_and_a_new_checkpoint_adds(spark, tmp_path, feed):
    add, stream = feed
    out, first, second = (str(tmp_path / n) for n in ("out", "c1", "c2"))
    add((1, "red boat"), (2, None))
    S.stream_preprocess(stream(), out, first)
    add((3, "blue boat"))
    S.stream_preprocess(stream(), out, first)
    assert ids(spark, out) == [1, 2, 3]
    S.stream_preprocess(stream(), out, second)
    assert ids(spark, out) == [1, 1, 2, 2, 3, 3]


def test_a_failed_batch_is_replayed_into_the_same_folder(spark, tmp_path, feed):
    add, stream = feed
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "c")
    add((1, "a"), (2, "b"))
    write = S.append_per_batch(lambda b: b.select("ad_id"), out)

    def write_then_fail(batch, batch_id):
        write(batch, batch_id)
        raise RuntimeError("stopped after the write")

    with pytest.raises(StreamingQueryException):
        S.run_per_batch(stream(), write_then_fail, checkpoint, "fails")
    S.run_per_batch(stream(), write, checkpoint, "works")
    assert ids(spark, out) == [1, 2]
    assert len([f for f in os.listdir(out) if f.startswith("batch=")]) == 1


def test_term_totals_go_on_after_a_restart(spark, tmp_path, feed):
    add, stream = feed
    out, first, second = (str(tmp_path / n) for n in ("out", "c1", "c2"))
    add((1, "boat boat lamp"))
    S.stream_term_totals(stream(), out, first)
    add((2, "boat"))
    S.stream_term_totals(stream(), out, first)
    totals = lambda: {r.term: (r.total, r.df) for r in S.read_term_totals(spark, out).collect()}
    assert totals() == {"boat": (3, 2), "lamp": (1, 1)}
    S.stream_term_totals(stream(), out, second)
    assert totals() == {"boat": (6, 4), "lamp": (2, 2)}


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    schema = spark.createDataFrame([], "k bigint, at bigint, v string").schema
    table = VersionedTable(spark, str(tmp_path / "t"), "k", "at", schema)
    batches = {"new": [(1, 5, "x"), (2, 5, "y")], "old": [(1, 3, "old"), (3, 1, "z")]}
    for batch_id in ("new", "old", "new", "old"):
        rows = spark.createDataFrame(batches[batch_id], schema)
        table.write_batch(table.newer_rows(rows, batch_id), batch_id)
        if batch_id == "old":
            assert sorted(map(tuple, table.read().collect())) == [(1, 5, "x"), (2, 5, "y"), (3, 1, "z")]


@pytest.fixture()
def table_of_files(spark, tmp_path):
    """A data folder whose table of ads is itself a folder of several files."""
    posted = dt.datetime(2024, 5, 1, 12)
    ads = spark.createDataFrame([(i, posted, 1, "en", "red boat") for i in range(6)], SCHEMA)
    ads.repartition(3).write.parquet(str(tmp_path / "ad_posts.parquet"))
    return str(tmp_path)


def test_daily_counts_cover_a_table_of_several_files(spark, table_of_files):
    days = catalog.stream_daily_posting_counts(spark, table_of_files).collect()
    assert [(str(r.day), r.n_rows, r.n_ads, r.n_advertisers) for r in days] == [("2024-05-01", 6, 6, 1)]


def test_term_totals_cover_a_table_of_several_files(spark, table_of_files):
    totals = {r.term: (r.total, r.df) for r in catalog.stream_term_totals(spark, table_of_files).collect()}
    assert totals == {"red": (6, 6), "boat": (6, 6)}
