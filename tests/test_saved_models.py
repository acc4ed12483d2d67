"""Models that are fitted once and used later."""

import pytest

from docpool.config import EmbedConfig, Word2VecSettings
from docpool.operators import pooling as P
from docpool.operators import terms as TM
from docpool.sources import models as M
from docpool.streaming import jobs as S

SMALL = EmbedConfig(word2vec=Word2VecSettings(vector_size=4, min_count=2, num_partitions=1))


@pytest.fixture(scope="module")
def corpus(spark):
    texts = ["the red boat", "red boat, red lamp", "lamp", None, "boat 12 12", "rare"]
    return spark.createDataFrame(list(enumerate(texts)), "ad_id long, body string")


def test_a_half_written_version_is_never_seen(spark, tmp_path):
    folder = str(tmp_path / "model")
    old, new = (spark.createDataFrame([("w", [v])], "word string, vector array<double>") for v in (1.0, 2.0))
    M.save_word_vectors(old, folder)
    new.write.parquet(f"{folder}/version=unfinished")  # as a job leaves it that stops before it publishes
    assert M.load_word_vectors(spark, folder).table.first().vector == [1.0]
    M.save_word_vectors(new, folder)
    loaded = M.load_word_vectors(spark, folder)
    assert (loaded.table.first().vector, loaded.dim) == ([2.0], 1)
    with pytest.raises(ValueError):
        M.save_word_vectors(new.union(spark.createDataFrame([("x", [1.0, 2.0])], new.schema)), folder)
    assert M.load_word_vectors(spark, folder).table.count() == 1


def test_a_stream_keeps_its_first_vocabulary(spark, tmp_path):
    """The corpus changes between two starts of the stream; the weights must not."""
    dictionary = P.load_dictionary(spark.createDataFrame([("boat", [1.0]), ("lamp", [5.0])], "word string, vector array<double>"))
    source, out, checkpoint, model = (str(tmp_path / n) for n in ("in", "out", "c", "m"))
    words = lambda *ads: spark.createDataFrame([(a,) for a in ads], "words array<string>")
    fits = []

    def start(ads):
        def fit():
            fits.append(1)
            return TM.fit_vocabulary(ads)

        stream = S.read_stream(spark, source, spark.createDataFrame([], "line string").schema, max_files=1)
        S.stream_embed_vocab(stream, dictionary, M.frozen_vocabulary(spark, model, fit), out, checkpoint)
        return sorted((r.ad_id, r.vec) for r in spark.read.parquet(out).collect())

    add = lambda *lines: spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(source)
    corpus = words(["boat", "lamp"], ["boat"], ["x"], [])
    add('{"ad_id":1,"body":"boat boat lamp unknown"}', "not json", '{"ad_id":2}')
    first = start(corpus)
    from math import log

    boat, lamp = 2 / 3 * log(5 / 3), 1 / 3 * log(5 / 2)
    assert first == [("1", [pytest.approx((2 * boat + 5 * lamp) / (boat + lamp))]), ("2", [0.0])]
    add('{"ad_id":3,"body":"boat boat lamp unknown"}')
    again = start(words(["lamp"], ["lamp"], ["lamp"]))
    assert again == [*first, ("3", first[0][1])] and fits == [1]
