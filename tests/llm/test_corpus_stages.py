"""Sharding and benchmark search on small tables."""

import random
import re

from pyspark.sql import functions as F

from docpool.llm.decontamination import find_benchmark_text
from docpool.llm.sharding import shard_rows


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i // 2, None if i % 7 else "x", "old") for i in range(1003)],
                                 "doc_id long, text string, Shard string")
    placed = shard_rows(rows, ["doc_id", "text"], 8)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(rows.limit(0), ["doc_id"], 8).count() == 0


def test_benchmark_hits_equal_a_search_at_every_word(spark):
    rnd = random.Random(2)
    say = lambda n: " ".join(rnd.choices(["Ab", "c", "d1", "été", "e"], k=n))
    items = [(i, say(rnd.choice([2, 5, 13, 20]))) for i in range(12)] + [(90, None), (91, "..."), (92, "")]
    docs = [(i, rnd.choice(["-", " ", "\n"]).join([say(20), rnd.choice(items[:12])[1], say(9)])) for i in range(80)]
    docs += [(900, None), (901, ""), (902, "c")]
    words = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            pattern = words(passage)
            n = min(13, len(pattern))
            windows = {tuple(pattern[i:i + n]) for i in range(len(pattern) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        want[doc] = (len(own), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_hit", F.lit("x"))
    for size in (1 << 20, 60):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
               for r in find_benchmark_text(table, benchmark, block_bytes=size).collect()}
        assert got == want
