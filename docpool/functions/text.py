"""Text cleaning expressions that run inside Spark's JVM, row by row, with no shuffle.

Cleaning deletes Unicode punctuation, lowercases, and splits at single
white-space characters (space, tab, line feed, vertical tab, form feed and
carriage return; a no-break space is part of a token). Stop words come from
the lists that ship with the installed Spark.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one character of Unicode general category P.
PUNCTUATION_PATTERN = r"\p{P}"
# Java's \s: space, \t, \n, \x0B, \f, \r.
WHITESPACE_PATTERN = r"\s"
WHITESPACE = " \t\n\x0b\f\r"
# A token made of ASCII digits only.
DIGITS_PATTERN = r"\A[0-9]+\z"
# The token that replaces a masked number.
NUMBER_TOKEN = "NUM"

# Spark's stop-word lists for the language codes found in the ad corpus.
LANGUAGE_STOP_LISTS = {"en": "english", "fr": "french", "de": "german", "es": "spanish"}


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def strip_punctuation(text: Column) -> Column:
    """Delete every punctuation character; null stays null."""
    return F.regexp_replace(text, PUNCTUATION_PATTERN, "")


def tokenize(text: Column) -> Column:
    """Lowercase and split at each single white-space character.

    Empty text gives one empty token; text of white space only gives none;
    trailing white space is dropped while leading and inner empty tokens
    stay in place. Null text gives no tokens.
    """
    def split(lowered: Column) -> Column:
        trimmed = F.rtrim(lowered, F.lit(WHITESPACE))
        return (
            F.when(lowered.isNull(), empty_strings())
            .when(lowered == "", F.array(F.lit("")))
            .when(trimmed == "", empty_strings())
            .otherwise(F.split(trimmed, WHITESPACE_PATTERN, -1))
        )

    # As a lambda's argument the text is cleaned once for each row, not once for each branch.
    return F.get(F.transform(F.array(F.lower(text)), split), 0)


@lru_cache(maxsize=None)
def stop_words(language: str) -> tuple[str, ...]:
    """The installed Spark default stop words of ``language`` (e.g. ``english``), lowercased."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(sorted({w.lower() for w in StopWordsRemover.loadDefaultStopWords(language)}))


def remove_stop_words(tokens: Column, language: str = "english") -> Column:
    """Drop stop words, keeping order and repeats of the other tokens.

    Tokens are expected lowercase (as ``tokenize`` gives), so matching ignores case.
    The list becomes a hash-set membership test inside the lambda.
    """
    words = list(stop_words(language))
    return F.filter(tokens, lambda w: ~w.isin(words))


def mask_numbers(tokens: Column) -> Column:
    """Replace each token of ASCII digits only by ``NUM``."""
    return F.transform(
        tokens, lambda w: F.when(w.rlike(DIGITS_PATTERN), F.lit(NUMBER_TOKEN)).otherwise(w)
    )


def is_digits(token: Column) -> Column:
    return token.rlike(DIGITS_PATTERN)


def normalized_lang(lang: Column) -> Column:
    """Declared language code, trimmed of white space and lowercased; empty becomes null."""
    v = F.lower(F.regexp_replace(lang, r"^\s+|\s+$", ""))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)
