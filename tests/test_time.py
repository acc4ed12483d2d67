"""Calendar months of UTC instants, whatever the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docpool.functions.time import in_utc_month, utc_month


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_ranges_of_months_agree_with_the_month_of_each_instant(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        starts = [int(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc).timestamp()) * 10**6
                  for y, m in ((2024, 2), (2024, 3), (2025, 1), (2025, 12), (2026, 1))]
        micros = spark.createDataFrame([(s + d,) for s in starts for d in (-1, 0, 1, 10**12)], "us long")
        rows = micros.select(F.timestamp_micros("us").alias("ts"))
        for month in (dt.date(2024, 2, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 12, 1)):
            wrong = rows.where(in_utc_month(F.col("ts"), month) != (utc_month(F.col("ts")) == F.lit(month)))
            assert wrong.count() == 0
            assert rows.where(in_utc_month(F.col("ts"), month)).count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_scan_of_one_month_reads_a_range(spark, sf_small):
    posts = spark.read.parquet(f"{sf_small}/ad_posts.parquet").where(in_utc_month(F.col("crawled_at"), dt.date(2025, 3, 1)))
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(crawled_at" in plan and "LessThan(crawled_at" in plan
