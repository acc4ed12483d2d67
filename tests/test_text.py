from pyspark.sql import functions as F

from docpool.functions import text as T
from docpool.operators import preprocess as PP


def test_reference_cleaning_cases(spark):
    df = spark.createDataFrame(
        [(0, "Glad to meet you spark! You are awesome"), (1, "Suicide squad is wonderful"), (2, "Harley quinn is so cute")],
        "id int, doc string",
    )
    out = dict(PP.preprocess(df, "id", "doc", remove_stop_words=True).select("id", "words").collect())
    assert out == {0: ["glad", "meet", "spark", "awesome"], 1: ["suicide", "squad", "wonderful"], 2: ["harley", "quinn", "cute"]}


def test_token_edge_cases(spark):
    cases = [
        ("", [""], [""]),
        ("!!!", [""], [""]),
        (" ", [], []),
        (" a", ["", "a"], ["", "a"]),
        ("a - b", ["a", "", "b"], ["a", "", "b"]),
        ("A\tB\nC\n", ["a", "b", "c"], ["a", "b", "c"]),
        ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
        ("don't e-mail «É»", ["dont", "email", "é"], ["dont", "email", "é"]),
        ("3.14 $5 50% a1", ["314", "$5", "50", "a1"], ["NUM", "$5", "NUM", "a1"]),
        ("a  b", ["a", "", "b"], ["a", "", "b"]),
        ("x\x0by\x0cz\r", ["x", "y", "z"], ["x", "y", "z"]),
        (None, [], []),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id int, body string")
    toks = df.select("id", T.tokenize(T.strip_punctuation(F.col("body"))).alias("t"))
    masked = toks.select("id", "t", T.mask_numbers(F.col("t")).alias("m"))
    got = {r["id"]: (r["t"], r["m"]) for r in masked.collect()}
    for i, (_, tokens, masked_tokens) in enumerate(cases):
        assert got[i] == (tokens, masked_tokens), cases[i]


def test_stop_words_keep_order_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([(1, "The cat and THE dog, the cat  home")], "ad_id bigint, body string")
    words = PP.remove_stop_words(df).first()["words"]
    assert words == ["cat", "dog", "cat", "", "home"]


def test_by_language_and_token_stats(spark):
    df = spark.createDataFrame(
        [(1, " FR ", "le chat et la maison"), (2, "pt", "o gato e a casa"), (3, None, "the 12 12 cats"), (4, "de", None)],
        "ad_id bigint, lang string, body string",
    )
    out = {r["ad_id"]: (r["stop_list"], r["words"]) for r in PP.preprocess_by_language(df).collect()}
    assert out[1] == ("french", ["chat", "maison"])
    assert out[2] == (None, ["o", "gato", "e", "a", "casa"])
    assert out[3] == (None, ["the", "12", "12", "cats"])
    assert out[4] == ("german", [])
    stats = {r["ad_id"]: tuple(r)[1:] for r in PP.document_token_stats(df).collect()}
    assert stats[3] == (4, 3, 2, 0, 2)
    assert stats[4] == (0, 0, 0, 0, 0)


def test_text_is_cleaned_once_for_each_row(spark):
    tokens = spark.createDataFrame([("A b",)], "body string").select(T.tokenize(T.strip_punctuation(F.col("body"))).alias("t"))
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1
