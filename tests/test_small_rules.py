"""Rules that hold for unusual input."""

from pyspark.sql import functions as F

from docpool.operators.pooling import embed_mean, load_dictionary
from docpool.functions.text import mask_numbers
from docpool.operators.pooling import weighted_vector_sum


def test_only_ascii_digits_are_numbers(spark):
    row = spark.createDataFrame([(["12", "12\u0085", "12\n", "١", "1a"],)], "t array<string>")
    assert row.select(mask_numbers(F.col("t"))).first()[0] == ["NUM", "12\u0085", "12\n", "١", "1a"]


def test_vector_sums_skip_null_vectors_without_ansi_mode(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (1, None), (1, [3.0, 4.0])], "k int, vec array<double>")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [tuple(r) for r in weighted_vector_sum(rows, ["k"], "vec").collect()] == [(1, 2, [4.0, 6.0])]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_rows_are_sorted_before_they_get_vectors(spark):
    words = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"])], "ad_id long, words array<string>")
    dictionary = load_dictionary(spark.createDataFrame([("a", [1.0, 3.0]), ("b", [3.0, 1.0])], "word string, vector array<double>"))
    found = embed_mean(words, dictionary, carry=("words",))
    assert sorted(map(tuple, found.collect())) == [(1, ["a", "b"], [2.0, 2.0]), (2, ["b"], [3.0, 1.0])]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # No row is made for a word, so there is none to join or to sort.
    assert "Join" not in plan and "Sort" not in plan
