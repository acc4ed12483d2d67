"""Keyed pseudonyms and mixing to target weights. All personal values are made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from docpool.llm.feistel import permute, shuffle_below
from docpool.llm.mixing import mix_to_targets, token_count
from docpool.llm.pseudonyms import pseudonymize


def luhn(digits):
    back = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(back)) % 10 == 0


def test_permutations_map_a_range_onto_itself(spark):
    seen = {r[0] for r in spark.range(12 * 35).select(permute(F.col("id"), 12, 35, "k")).collect()}
    assert seen == set(range(12 * 35))
    for n in (1, 2, 3, 10, 997):
        seen = {r[0] for r in spark.range(n).select(shuffle_below(spark, F.col("id"), n, "k")).collect()}
        assert seen == set(range(n))


def test_pseudonyms_keep_format_and_links(spark):
    card, phone, net, day, mail = "4111111111111111", "+1 (555) 010-4477", "10.20.30.40", "2024-02-29", "Ann.Lee@example.org"
    text = f"Card {card}, call {phone} or {mail}; host {net} on {day}."
    rows = [(1, text, 7), (2, f"{day} {card}", 7), (3, "4111111111111112 999.1.1.1 2023-02-30 1234", 7),
            (4, None, 7), (5, "", 7), (6, "word " * 100_000 + card, 7), (1, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Replaced long")
    found = pseudonymize(docs, "k").collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == 7 and len({r.text for r in found if r.doc_id == 1}) == 1
    parts = re.fullmatch(r"Card (\d{16}), call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\S+@example\.org); "
                         r"host (\d+\.\d+\.\d+\.\d+) on (\d{4}-\d\d-\d\d)\.", got[1].text)
    assert parts and got[1].n_replaced == 5
    assert luhn(parts[1]) and all(int(p) < 256 for p in parts[4].split(".")) and dt.date.fromisoformat(parts[5])
    assert not {card, phone, net, day, mail} & set(parts.groups())
    assert got[2].text == f"{parts[5]} {parts[1]}"
    assert (got[3].text, got[3].n_replaced) == (rows[2][1], 0)
    assert (got[4].text, got[4].n_replaced, got[5].text, got[5].n_replaced) == (None, 0, "", 0)
    assert got[6].text == "word " * 100_000 + parts[1]
    assert pseudonymize(docs, "other").where("doc_id = 2").first().text != got[2].text


def test_forms_of_numbers_and_dates(spark):
    forms = ["555-123-4567", "(555) 123-4567", "555.123.4567", "+44 20 7946 0958", "+1 (555) 123-4567", "4111 1111 1111 1111",
             "4111-1111-1111-1111", "3782 822463 10005", "31/12/1999", "12/31/1999", "1999-12-31"]
    docs = spark.createDataFrame([(i, f"at {f}, so") for i, f in enumerate(forms)], "doc_id long, text string")
    got = [r.text[3:-4] for r in pseudonymize(docs, "k").orderBy("doc_id").collect()]
    assert all(new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old) for old, new in zip(forms, got))
    digits = [re.sub(r"\D", "", g) for g in got]
    assert digits[0] == digits[1] == digits[2] == digits[4][1:] and digits[5] == digits[6] and luhn(digits[5]) and luhn(digits[7])
    assert got[3].startswith("+44 ") and got[4].startswith("+1 ")
    day, month, year = got[8].split("/")
    assert got[9] == f"{month}/{day}/{year}" and got[10] == f"{year}-{month}-{day}"


def test_long_unbroken_texts_take_linear_time(spark):
    texts = ["x@b" + ".b" * 50_000, "a" * 1_000_000, "a." * 300_000, "1" * 500_000, "+1" * 200_000, "12-" * 200_000]
    found = pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in found] == [1, 0, 0, 0, 0, 0] and [r.text for r in found[1:]] == texts[1:]


def test_different_dates_and_cards_stay_different(spark):
    days = [(i, str(dt.date(2000, 1, 1) + dt.timedelta(i))) for i in range(2000)]
    cards = [(i, str(i)) for i in range(4000000000000, 4000000003000) if luhn(str(i))]
    for rows in (days, cards):
        found = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
        assert len({r.text for r in found}) == len(rows)
        assert {len(r.text) for r in found} == {len(rows[0][1])}


def test_tokens_are_stretches_without_white_space(spark):
    rows = [("a b", 2), ("  a\t\nb c ", 3), ("", 0), (" \n", 0), (None, 0), ("x", 1)]
    found = spark.createDataFrame(rows, "text string, want long").select(token_count(F.col("text")), "want")
    assert all(got == want for got, want in found.collect())


def test_kept_tokens_reach_the_target_marginals(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "news").alias("source"),
        F.when(F.col("id") % 4 == 0, "fr").otherwise("en").alias("lang"), F.lit("x").alias("KEPT"))
    mixed = mix_to_targets(docs, "text", "doc_id", {"source": F.col("source"), "lang": F.col("lang")})
    assert mixed.count() == 40_000 and mixed.agg(F.max("keep_probability")).first()[0] == pytest.approx(1)
    for dim, shares in (("source", {"web": 0.7, "news": 0.2, None: 0.1}), ("lang", {"en": 0.75, "fr": 0.25})):
        total = sum(s**0.7 for s in shares.values())
        kept = {r[0]: r["count"] for r in mixed.where("kept").groupBy(dim).count().collect()}
        for value, share in shares.items():
            assert kept[value] / sum(kept.values()) == pytest.approx(share**0.7 / total, abs=0.015)


def test_a_tiny_source_does_not_thin_a_large_one(spark, caplog):
    large = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(1000)).alias("text"),
                                       F.lit("web").alias("source"), F.when(F.col("id") % 4 == 0, "fr").otherwise("en").alias("lang"))
    docs = large.union(spark.createDataFrame([(-1, "", "tiny", "en")], large.schema))
    mixed = mix_to_targets(docs, "text", "doc_id", {"source": F.col("source"), "lang": F.col("lang")}, budget=0.5)
    kept = {(r.source, r.lang): r["count"] for r in mixed.where("kept").groupBy("source", "lang").count().collect()}
    assert kept["tiny", "en"] == 1
    french = 0.25**0.7 / (0.25**0.7 + 0.75**0.7)
    assert kept["web", "fr"] == pytest.approx(10_000 * french, rel=0.05)
    assert kept["web", "en"] == pytest.approx(10_000 * (1 - french), rel=0.05)
    assert "source: 1 values are kept whole" in caplog.text


def test_mixing_odd_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, None, "s"), (3, "", "s"), (4, "c", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dims = {"source": F.col("source")}
    mixed = mix_to_targets(docs, "text", "doc_id", dims).collect()
    assert len(mixed) == 5 and all(0 < r.keep_probability <= 1 and r.kept is not None for r in mixed)
    assert len({r.kept for r in mixed if r.doc_id == 1}) == 1
    assert mix_to_targets(docs.limit(0), "text", "doc_id", dims).count() == 0
