"""Which lines of a dump count as objects, and how their values are read. All lines are made up for the test."""

import datetime as dt
import os

import pytest

from docpool.sources.json_dump import bad_json_lines, convert_json_corpus, parse_ad_dump, read_dump_files, read_json_corpus
from docpool.streaming import jobs as S

GOOD = ['{}', ' {"ad_id": 1, "body": "a"} ', '{"ad_id": "2", "ad_id": "3", "body": "b"}', '{"ad_id": 4, "body": "}]"}']
BAD = ['', ' ', 'null', '[]', '[{}]', '1', '"x"', '{"ad_id":1} junk', '{"ad_id":1}{"ad_id":2}', '{"ad_id":1},{"ad_id":2}',
       '{"ad_id":1}],[{"ad_id":2}', '{"ad_id":1},"s":{"ad_id":2}', '{"ad_id": 1, "bo', "{'ad_id':1}", '{"ad_id":NaN}', '{ad_id:1}']
# Line, id and text of the corpus row.
VALUES = [
    ('{"ad_id":1e3,"body":"x"}', "1000", "x"),
    ('{"ad_id":123456789012345678901234567890123456789012}', "123456789012345678901234567890123456789012", None),
    ('{"ad_id":2.5,"body":7}', "2.5", None),
    ('{"ad_id":2.5e-3,"body":true}', "0.0025", None),
    ('{"ad_id":-4.0,"body":null}', "-4", None),
    ('{"ad_id":"1e3","body":{"x":1}}', "1e3", None),
    ('{"ad_id":"5.0","body":"\\u00e9\\n\\"q\\""}', "5.0", 'é\n"q"'),
    ('{"ad_id":7,"body":{"x":1},"body":"later"}', "7", None),
    ('{"ad_id":8,"ad_id":9,"body":"\\"b\\"","meta":{"a":1,"a":2}}', "8", '"b"'),
]


def table(spark, lines):
    return spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "dump_file string, line_no bigint, line string")


def test_only_whole_objects_are_rows(spark):
    lines = spark.createDataFrame([(x,) for x in GOOD + BAD + [None]], "line string")
    assert sorted(r.line for r in bad_json_lines(lines).collect() if r.line is not None) == sorted(BAD)
    assert sorted(read_json_corpus(lines).collect(), key=str) == sorted(
        [(None, None), ("1", "a"), ("2", "b"), ("4", "}]")], key=str)


@pytest.mark.parametrize("way", ["read", "convert", "stream"])
def test_values_of_corpus_rows(spark, tmp_path, way):
    lines = table(spark, [v[0] for v in VALUES] + BAD)
    if way == "read":
        rows = read_json_corpus(lines)
    elif way == "convert":
        rows = convert_json_corpus(lines, str(tmp_path / "corpus"), str(tmp_path / "bad"))
        assert spark.read.parquet(str(tmp_path / "bad")).count() == len(BAD)
    else:
        lines.write.parquet(str(tmp_path / "in"))
        S.stream_convert_json_corpus(S.read_stream(spark, str(tmp_path / "in"), lines.schema), *(str(tmp_path / n) for n in ("out", "bad", "c")))
        rows = spark.read.parquet(str(tmp_path / "out")).select("ad_id", "body")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([v[1:] for v in VALUES], key=str)


def test_typed_records(spark):
    lines = ['{"ad_id":"007","advertiser":5,"posted":"2025-03-01T10:00:00Z","meta":{"source":"s","source":"t","flags":["a"]}}',
             '{"ad_id":1,"ad_id":2,"lang":"en","title":3,"posted":"2025","body":"b"}',
             '{"ad_id":1.5,"advertiser":"x1","posted":"2025-03-01T12:30:00.25+02:00","title":"t"}',
             '{"posted":"2025-03-01T10:00"}', '{"posted":"2025-03-01"}', '{"posted":5}']
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        found = parse_ad_dump(table(spark, lines)).selectExpr(
            "ad_id", "advertiser_id", "lang", "title", "body", "unix_micros(posted_at) AS at", "line_no").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    at = lambda *t: int(dt.datetime(*t, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert [tuple(r)[:6] for r in found] == [
        (7, 5, None, None, None, at(2025, 3, 1, 10)), (1, None, "en", None, "b", None),
        (None, None, None, "t", None, at(2025, 3, 1, 10, 30, 0, 250_000)), (None,) * 5 + (at(2025, 3, 1, 10),), (None,) * 6, (None,) * 6]


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_dump_files_with_each_line_end(spark, tmp_path, end):
    os.makedirs(tmp_path / "in" / "day=1")
    for name, lines in (("a.jsonl", GOOD[1:] + BAD[:3]), ("day=1/b.jsonl", ['{"ad_id":9,"body":"é"}', "cut {"])):
        (tmp_path / "in" / name).write_bytes("".join(x + end for x in lines).encode())
    lines = read_dump_files(spark, str(tmp_path / "in"))
    for _ in range(2):  # running again replaces the corpus
        corpus = convert_json_corpus(lines, str(tmp_path / "corpus"), str(tmp_path / "bad"))
        assert sorted(map(tuple, corpus.collect())) == [("1", "a"), ("2", "b"), ("4", "}]"), ("9", "é")]
    bad = {(os.path.basename(r.dump_file), r.line) for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {("a.jsonl", ""), ("a.jsonl", " "), ("a.jsonl", "null"), ("b.jsonl", "cut {")}
