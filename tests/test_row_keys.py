"""Keys of rows must not depend on the order in which a task receives its rows."""

import random

from pyspark.sql import functions as F

from docpool.operators.pooling import embed_mean, load_dictionary
from docpool.runtime import row_key


def test_keys_follow_the_rows_and_not_their_order(spark):
    rows = [(i % 40, ["boat"] * (i % 3), {"a": 1}) for i in range(200)]
    seen = []
    for _ in range(3):
        random.Random(len(seen)).shuffle(rows)
        keyed = row_key(spark.createDataFrame(rows, "ad_id long, words array<string>, extra map<string, int>").coalesce(1))
        seen.append(sorted((r._row, r.ad_id, r.words) for r in keyed.collect()))
    assert seen[0] == seen[1] == seen[2] and len({k for k, _, _ in seen[0]}) == 200


def test_pooling_sorts_before_it_numbers_rows(spark):
    dictionary = load_dictionary(spark.createDataFrame([("boat", [1.0])], "word string, vector array<double>"))
    ads = spark.createDataFrame([(1, ["boat"], "x")], "ad_id long, words array<string>, other string")
    plan = embed_mean(ads.repartition(3), dictionary)._jdf.queryExecution().optimizedPlan().toString()
    # Pooling needs no numbers for its rows, and so no sort that would make them safe.
    assert "monotonically_increasing_id" not in plan and "Sort" not in plan and "other" not in plan.split("Repartition")[0]
