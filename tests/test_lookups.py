"""Words looked up in tables that tasks hold: in parts, by group of rows, and without moving documents."""

from tests.conftest import rows_of

from docpool.operators import lookups as L
from docpool.operators import pooling as P
from docpool.operators import terms as TM
from docpool.sources.corpus import write_result


def documents(spark):
    rows = [(1, ["a", "b", "a"]), (2, []), (3, None), (4, ["c", None, "x", "b"]), (4, ["c", None, "x", "b"])]
    return spark.createDataFrame(rows, "ad_id bigint, words array<string>")


def dictionary(spark):
    return P.load_dictionary(spark.createDataFrame(
        [("a", [1.0, 0.1]), ("b", [0.0, 2.0]), ("c", [3.0, 3.0]), ("unused", [9.0, 9.0])], "word string, vector array<double>"))


def results(spark):
    docs, words = documents(spark), dictionary(spark)
    vocab = TM.fit_vocabulary(docs)
    return [rows_of(df) for df in (
        P.embed_mean(docs, words), P.embed_tfidf_vocab(docs, words, vocab), TM.tfidf_vocab(docs, vocab),
        P.embed_tfidf_hashed(docs, words, TM.fit_hashed_idf(docs)))]


def test_a_table_in_parts_gives_the_same_rows(spark, monkeypatch):
    whole = results(spark)
    assert whole[0] == [(1, (0.666666667, 0.733333333)), (2, (0.0, 0.0)), (3, (0.0, 0.0)), (4, (0.75, 1.25)), (4, (0.75, 1.25))]
    monkeypatch.setattr(L, "PART_LIMIT", 60)
    assert results(spark) == whole


def test_no_document_is_shuffled_for_its_weights_or_vector(spark):
    docs, words = documents(spark), dictionary(spark)
    vocab = TM.fit_vocabulary(docs)
    frames = [P.embed_mean(docs, words, carry=("words",)), P.embed_tfidf_vocab(docs, words, vocab), TM.tfidf_vocab(docs, vocab),
              TM.tfidf_hashed(docs, TM.fit_hashed_idf(docs))]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Sort" not in plan


def test_rows_are_stored_once_however_large_the_table_is(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(L, "PART_LIMIT", 60)
    monkeypatch.setattr(L, "write_result", lambda df, path: stored.append(path) or write_result(df, path))
    words = P.load_dictionary(spark.createDataFrame([(w, [1.0, 2.0]) for w in "abcdefghij"], "word string, vector array<double>"))
    assert rows_of(P.embed_mean(documents(spark), words))[0] == (1, (1.0, 2.0))
    assert len(stored) == 1


def test_groups_look_up_their_own_words_in_a_large_table(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(1, "en", ["a", "b"]), (2, "fr", ["a", None, "a"]), (3, "fr", ["b"]), (4, "", ["a"])], "ad_id long, language string, words array<string>")
    words = P.Dictionary(spark.createDataFrame(
        [("en", "a", [1.0]), ("en", "b", [2.0]), ("fr", "a", [0.1])], "language string, word string, vector array<double>"), 1, 1000)

    def vectors():
        return rows_of(P.embed_tfidf_vocab(docs, words, TM.fit_vocabulary(docs, by=("language",)), by=("language",)))

    whole = vectors()
    monkeypatch.setattr(L, "PART_LIMIT", 60)
    monkeypatch.setattr(L, "WORDS_PER_BLOCK", 2)
    assert vectors() == whole


def test_words_are_stored_once_for_a_large_dictionary(spark, monkeypatch):
    stored = []
    docs, words = documents(spark), dictionary(spark)
    vocab = TM.fit_vocabulary(docs)
    monkeypatch.setattr(L, "PART_LIMIT", vocab.size_bytes)
    monkeypatch.setattr(L, "write_result", lambda df, path: stored.append(df.dtypes) or write_result(df, path))
    P.embed_tfidf_vocab(docs, words, vocab, carry=("words",)).collect()
    assert sorted(kind for _, kind in stored[0]) == ["array<double>", "array<string>", "bigint", "bigint"]


def test_single_precision_decides_if_a_dictionary_is_held_whole(spark, monkeypatch):
    words = P.load_dictionary(spark.createDataFrame([("a", [0.5] * 100), ("b", [0.25] * 100)], "word string, vector array<double>"))
    monkeypatch.setattr(L, "PART_LIMIT", words.size_bytes - 400)
    found = P.embed_mean(documents(spark), words)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows_of(found)[3][1][0] == 0.0625
