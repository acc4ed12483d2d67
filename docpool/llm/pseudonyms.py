"""Pseudonyms for personal numbers and dates that keep their format.

Each value found is checked first (card numbers by their check digit, addresses
by the range of their parts, dates by the calendar) and then mapped by a keyed
permutation of all values of its format. Equal values stay equal in every
document, different ones stay different, and without the key nobody can go back.
All work is done by built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpool.llm.feistel import permute, shuffle_below
from docpool.llm.rows import replace_column
from docpool.runtime import work_dir

# Possessive repeats and a fixed start keep the search linear in texts without spaces.
MAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++"
ABROAD = r"(?<![\w+])[+]\d{1,3}(?:[ .-]?(?:[(]\d{1,4}[)]|\d{1,5}+)){2,5}+(?!\d)"
PHONE = r"(?<![\w.+-])(?:[(]\d{3}[)] ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-]|[.]\d)"
NETWORK = r"(?<![\d.])\d{1,3}(?:[.]\d{1,3}){3}(?![\d]|[.]\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
SLASHED = r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/])"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d])"
ANY = "|".join((MAIL, ABROAD, CARD, PHONE, NETWORK, DATE, SLASHED))
FIRST_DAY, DAYS = "1900-01-01", 73049


def _digits(value: Column, length: Column) -> Column:
    return F.lpad(value.cast("string"), length, F.lit("0"))


def _permute_digits(digits: Column, length: Column, key: str) -> Column:
    """Digits mapped to as many other digits (at most 18)."""
    half = F.call_function("div", length, F.lit(2))
    low, high = (F.pow(F.lit(10.0), n).cast("long") for n in (half, length - half))
    return _digits(permute(digits.cast("long"), low, high, key), length)


def _check_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled and cast to one digit."""
    backwards = F.split(F.reverse(digits), "")
    weighed = F.transform(
        backwards,
        lambda d, i: F.when(i % 2 == 0, d.cast("int"))
        .when(d.cast("int") > 4, d.cast("int") * 2 - 9)
        .otherwise(d.cast("int") * 2),
    )
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one, all else in place."""
    start = F.struct(F.lit(0).alias("used"), F.lit("").alias("text"))
    return F.aggregate(
        F.split(value, ""), start,
        lambda done, c: F.when(
            c.between("0", "9"), F.struct((done["used"] + 1).alias("used"), F.concat(done["text"], F.substring(digits, done["used"] + 1, F.lit(1))).alias("text"))
        ).otherwise(F.struct(done["used"].alias("used"), F.concat(done["text"], c).alias("text"))),
    )["text"]


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    size = F.length(digits) - 1
    body = _permute_digits(F.left(digits, size), size, key + "card")
    check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_check_sum(digits) % 10 == 0, _refilled(value, F.concat(body, check))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """A telephone number with its country code and separators kept."""
    code = F.regexp_extract(value, r"^[+]\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(code) + 1, F.lit(64))
    digits = F.regexp_replace(rest, r"\D", "")
    return F.concat(code, _refilled(rest, _permute_digits(digits, F.length(digits), key + "phone")))


def _network(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, "[.]"), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    new = permute(number, 65536, 65536, key + "network")
    bytes_ = F.array(*[F.shiftright(new, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])
    valid = F.forall(parts, lambda p: p < 256)
    return F.when(valid, F.array_join(bytes_, ".")).otherwise(value)


def _mail(value: Column, key: str) -> Column:
    """Mail names have no fixed format; a keyed hash of the address stands for the name."""
    name = F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 16)
    return F.concat(F.lit("user-"), name, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced and counted in ``n_replaced``.

    Covers card numbers (plain or grouped by spaces or hyphens), telephone numbers
    (ten digits in the usual groups, or any with ``+`` and a country code), IPv4
    addresses, dates from 1900 to 2099 (``2024-02-29``, ``29/2/2024``, ``2/29/2024``) and
    mail addresses. Separators stay, and a number keeps its pseudonym however it
    is written. Values that fail their check stay. Null stays null and counts 0; other
    columns stay as they are.

    ``key`` is a secret: who knows it can undo the permutations.
    """
    spark = docs.sparkSession
    work_dir(spark)

    def moved(day: Column) -> tuple[Column, Column]:
        """Whether a date is in range, and the date that takes its place."""
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        new = shuffle_below(spark, number.cast("long"), DAYS, key + "date").cast("int")
        return (number >= 0) & (number < DAYS), F.date_add(F.lit(FIRST_DAY).cast("date"), new)

    def date(value: Column) -> Column:
        valid, new = moved(F.try_to_date(value, "yyyy-MM-dd"))
        return F.when(valid, new.cast("string")).otherwise(value)

    def slashed(value: Column) -> Column:
        """Day first if that makes a date, else month first."""
        by_day, by_month = F.try_to_date(value, "d/M/yyyy"), F.try_to_date(value, "M/d/yyyy")
        valid, new = moved(F.coalesce(by_day, by_month))
        written = F.when(by_day.isNotNull(), F.date_format(new, "dd/MM/yyyy")).otherwise(F.date_format(new, "MM/dd/yyyy"))
        return F.when(valid, written).otherwise(value)

    def replaced(value: Column) -> Column:
        return (
            F.when(value.contains("@"), _mail(value, key))
            .when(value.contains("/"), slashed(value))
            .when(value.startswith("+") | value.rlike(r"^[(]?\d{3}[) .-]+\d{3}[ .-]\d{4}$"), _phone(value, key))
            .when(value.contains("."), _network(value, key))
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), date(value))
            .otherwise(_card(value, key))
        )

    whole = F.col(f"`{text}`")
    found = F.regexp_extract_all(whole, F.lit(ANY), F.lit(0))
    between = F.split(whole, ANY, -1)
    new = F.transform(found, replaced)
    joined = F.array_join(
        F.zip_with(between, new, lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), ""
    )
    changed = F.coalesce(F.size(F.filter(F.arrays_zip(found.alias("a"), new.alias("b")),
                                         lambda x: x["a"] != x["b"])), F.lit(0))
    order = docs.columns
    out = replace_column(docs.withColumn("n_replaced", F.when(whole.isNull(), 0).otherwise(changed)),
                         text, joined)
    return out.select(*[f"`{c}`" for c in order if c.lower() != "n_replaced"], "n_replaced")
