"""The raw JSON Lines ad dump.

The dump arrives as text files or as a table of lines, ``(dump_file, line_no, line)``. A line
that holds one complete JSON object is an ad record; every other line (blank,
truncated, an array, a scalar or ``null``) is quarantined with its file and
line number. Each line is parsed once into Spark's VARIANT type, whose
per-value schema tells objects from everything else, so the work stays in the
JVM and spreads over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of an ad record in the dump.
AD_RECORD_SCHEMA = (
    "ad_id string, advertiser string, lang string, posted string, title string, body string, "
    "meta struct<source string, flags array<string>>"
)

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Spark's parser also takes 'single quotes' and NaN unless told not to.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.]\d{1,9})?)?(Z|[+-]\d\d:?\d\d)?\z"


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(dump_file, line)`` of every line in the text files below ``folder``.

    A line ends at a line feed, a carriage return or both together. Large files
    are split over tasks.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("dump_file"), F.col("value").alias("line"))


def _variant(line: Column) -> Column:
    return F.try_parse_json(line)


def is_json_object(line: Column) -> Column:
    """True when the whole line is one JSON object, whatever its keys.

    A parser stops after the first value, so trailing text shows only when the
    line stands inside an array and inside an object, both of which must close.
    """
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", _STRICT)
    held = F.from_json(F.concat(F.lit('{"r":'), line, F.lit("}")), "r map<string,string>", _STRICT)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & held["r"].isNotNull(), F.lit(False))


def _first_json(line_col: str, key: str) -> Column:
    """The JSON text of a key's first value; strings keep their quotes."""
    return F.get_json_object(F.concat(F.lit("["), F.col(line_col), F.lit("]")), f"$[*].{key}")


def _field_type(v: Column, line_col: str, key: str) -> Column:
    """The type name of a key's value, or of its first value in an object with repeated keys."""
    first = _first_json(line_col, key)
    known = F.when(first.startswith('"'), "STRING").when(first.rlike(r"\A-?[0-9]+\z"), "BIGINT").when(first.isNotNull(), "OTHER")
    return F.when(v.isNull(), known).otherwise(F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant")))


def _as_text(v: Column, line_col: str, key: str) -> Column:
    """A key's value as text (its first one if the key repeats): strings as written, numbers in plain digits."""
    found = F.when(v.isNull(), F.get_json_object(F.col(line_col), f"$.{key}")).otherwise(F.try_variant_get(v, f"$.{key}", "string"))
    # A variant holds numbers of more than 38 digits, or with an exponent, as doubles.
    written = F.get_json_object(F.col(line_col), f"$.{key}")
    digits = F.regexp_replace(F.format_string("%.60f", found.try_cast("double")), r"[.]?0+$", "")
    inexact = (_field_type(v, line_col, key) != "STRING") & found.rlike(r"\A-?[0-9]+[.][0-9]+(E-?[0-9]+)?\z") & (
        found.contains("E") | found.endswith(".0"))
    return F.when(inexact, F.when(written.rlike(r"\A-?[0-9]+\z"), written).otherwise(digits)).otherwise(found)


def json_objects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are one complete JSON object, with the parsed value in ``_v`` (null if a key repeats)."""
    return lines.where(is_json_object(F.col(line_col))).withColumn("_v", _variant(F.col(line_col)))


def bad_json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that cannot become corpus rows, every column copied unchanged."""
    return lines.where(~is_json_object(F.col(line_col)))


def read_json_corpus(
    lines: DataFrame, id_key: str = "ad_id", text_key: str = "body", line_col: str = "line"
) -> DataFrame:
    """Project id and text of every JSON object line, repeated lines each time.

    The id comes back as text (a number in plain decimal digits, a string as
    written) and the text with JSON escapes decoded; a missing or null key
    gives null, and so does a text that is not a string. Of a repeated key the
    first value counts.
    """
    objs = json_objects(lines, line_col)
    v = F.col("_v")
    text = F.when(v.isNull(), F.get_json_object(F.col(line_col), f"$.{text_key}")).otherwise(F.try_variant_get(v, f"$.{text_key}", "string"))
    return objs.select(
        _as_text(v, line_col, id_key).alias(id_key),
        F.when(_field_type(v, line_col, text_key) == "STRING", text).alias(text_key),
    )


def _digits_to_long(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def _value(v: Column, parsed: Column, key: str) -> Column:
    """A key's value as text, the first one if the object repeats keys."""
    return F.when(v.isNull(), F.get_json_object("line", f"$.{key}")).otherwise(parsed)


def _integer_key(v: Column, parsed: Column, key: str) -> Column:
    kind, text = _field_type(v, "line", key), _value(v, parsed, key)
    return (
        F.when(kind.isin(*_INTEGER_TYPES), text.try_cast("bigint"))
        .when(kind == "STRING", _digits_to_long(text))
        .cast("bigint")
    )


def _string_key(v: Column, parsed: Column, key: str) -> Column:
    return F.when(_field_type(v, "line", key) == "STRING", _value(v, parsed, key))


def _instant(text: Column) -> Column:
    """An ISO-8601 date and time; without a zone it is UTC. Anything else is null."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)\z"), text).otherwise(F.concat(text, F.lit("Z")))
    with_seconds = F.regexp_replace(zoned, r"(T\d\d:\d\d)(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(_INSTANT), F.try_to_timestamp(with_seconds))


def parse_ad_dump(lines: DataFrame) -> DataFrame:
    """Typed ad records of the object lines, keeping dump file and line number.

    Fields are read with the declared :data:`AD_RECORD_SCHEMA`; a missing key
    gives null and never drops the row. Ids are JSON integers or strings of
    ASCII digits; the posting time is an ISO-8601 instant.
    """
    objs = json_objects(lines)
    rec = F.from_json(F.col("line"), AD_RECORD_SCHEMA)
    v = F.col("_v")
    r = objs.select("dump_file", "line_no", "line", "_v", rec.alias("_r"))
    return r.select(
        "dump_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        _integer_key(v, F.col("_r.ad_id"), "ad_id").alias("ad_id"),
        _integer_key(v, F.col("_r.advertiser"), "advertiser").alias("advertiser_id"),
        _string_key(v, F.col("_r.lang"), "lang").alias("lang"),
        _instant(_string_key(v, F.col("_r.posted"), "posted")).alias("posted_at"),
        _string_key(v, F.col("_r.title"), "title").alias("title"),
        _string_key(v, F.col("_r.body"), "body").alias("body"),
        F.col("_r.meta.source").alias("meta_source"),
        F.col("_r.meta.flags").alias("meta_flags"),
    )


def convert_json_corpus(
    lines: DataFrame,
    corpus_path: str,
    quarantine_path: str | None = None,
    id_key: str = "ad_id",
    text_key: str = "body",
) -> DataFrame:
    """Write the two-column Parquet corpus of the dump, replacing earlier output.

    Bad lines go to ``quarantine_path`` when given. Returns the corpus as
    read back from the folder, so callers see exactly what was written.
    """
    spark = lines.sparkSession
    read_json_corpus(lines, id_key, text_key).write.mode("overwrite").parquet(corpus_path)
    if quarantine_path is not None:
        bad_json_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(corpus_path)
