"""The stages of the corpus pipeline on small tables with odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, _key string"


def _words(seed, n=40):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(n))


def _row(doc_id, text, source="web"):
    return (doc_id, text, "en" if doc_id else None, source, None if text is None else len(text), "extra")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of which every tenth is toxic, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", _words("item", 20)), ("none", None)], "item_id string, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_document_of_each_group_stays(spark, folder):
    a, b, c = _words(1), _words(2), _words(3)
    near = b + " oneword"
    rows = [_row(7, a), _row(3, a), _row(3, a), _row(None, a),          # copies, one of them twice
            _row(5, near), _row(9, b), _row(None, near + " more"),      # near copies
            _row(None, c), _row(None, c),                               # copies without any id
            _row(20, ""), _row(21, None), _row(22, " "), _row(20, "")]  # no words
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "_key"]
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert got == sorted([(3, a), (5, near), (None, c), (20, ""), (21, None), (22, " ")], key=repr)


def test_benchmark_text_goes_and_documents_without_words_stay(spark, folder):
    docs = spark.createDataFrame([_row(1, "so " + _words("item", 20)), _row(2, _words(4)), _row(3, None), _row(3, None)], DOCS)
    assert sorted(r.doc_id for r in pipeline.drop_contaminated(spark, docs, folder).collect()) == [2, 3, 3]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_empty_tables(spark, folder, name, stage):
    none = spark.createDataFrame([], DOCS)
    left = stage(spark, none, folder)
    assert left.count() == 0 and left.columns[:6] == none.columns


def test_all_stages_in_a_row(spark, folder):
    insult = "you utter grubnak"
    rows = [_row(i, _words(i) + (f" {insult} {insult} " if i % 10 == 0 else " ") + _words(-i)) for i in range(300)]
    rows += [_row(1000 + i, rows[i][1]) for i in range(50)] + [_row(2000, None), _row(2001, "x " + _words("item", 20))]
    docs = spark.createDataFrame(rows, DOCS)
    for name, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
    assert {r.doc_id for r in docs.collect()} == {i for i in range(300) if i % 10} | {2000}
    placed = pipeline.shard(spark, docs, folder).collect()
    assert sorted({r.shard for r in placed}) == list(range(8)) and len(placed) == 271
