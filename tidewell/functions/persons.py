"""Parsing and validation of ``first,last,age`` person lines.

A line is cut at every comma, empty fields at the end are dropped, and each
field is trimmed of U+0000..U+0020.  The first failing check names the error:

    field_count, age_not_integer, blank_first_name, blank_last_name,
    negative_age, age_too_old

Valid ages are 0 to 199.  The placeholder ``Unknown,Unknown,0`` is what failed
lines turn into downstream, so it is removed from the valid stream as well.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import col, trim_control

# Reasons, in the order the checks run.
FIELD_COUNT = "field_count"
AGE_NOT_INTEGER = "age_not_integer"
BLANK_FIRST_NAME = "blank_first_name"
BLANK_LAST_NAME = "blank_last_name"
NEGATIVE_AGE = "negative_age"
AGE_TOO_OLD = "age_too_old"
REASONS = (FIELD_COUNT, AGE_NOT_INTEGER, BLANK_FIRST_NAME, BLANK_LAST_NAME, NEGATIVE_AGE, AGE_TOO_OLD)

MAX_AGE_EXCLUSIVE = 200
PLACEHOLDER = ("Unknown", "Unknown", 0)


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and the ASCII digit of its value."""
    digits = [chr(cp) for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


UNICODE_DIGITS, ASCII_VALUES = _decimal_digits()


def unicode_int(c: Column | str) -> Column:
    """Optional sign then decimal digits of any script, as a 32-bit int; null otherwise."""
    ascii_form = F.translate(col(c), UNICODE_DIGITS, ASCII_VALUES)
    return F.when(ascii_form.rlike(r"^[+-]?[0-9]+\z"), ascii_form.try_cast("int"))


def parse_person(line: Column | str) -> Column:
    """Struct ``(first_name, last_name, age, error)``; names and age are null unless valid.

    A single expression, convenient for ad-hoc use.  Jobs over large inputs use
    :func:`parse_persons`, which computes every intermediate value once.
    """
    line = col(line)
    fields = F.split(F.rtrim(line, F.lit(",")), ",", -1)
    first = trim_control(F.get(fields, 0))
    last = trim_control(F.get(fields, 1))
    age = unicode_int(trim_control(F.get(fields, 2)))
    error = _error(line.isNull() | (F.size(fields) != 3), age, first, last)
    valid = error.isNull()
    return F.struct(
        F.when(valid, first).alias("first_name"),
        F.when(valid, last).alias("last_name"),
        F.when(valid, age).alias("age"),
        error.alias("error"),
    )


def _error(wrong_count: Column, age: Column, first: Column, last: Column) -> Column:
    return (
        F.when(wrong_count, F.lit(FIELD_COUNT))
        .when(age.isNull(), F.lit(AGE_NOT_INTEGER))
        .when(first == "", F.lit(BLANK_FIRST_NAME))
        .when(last == "", F.lit(BLANK_LAST_NAME))
        .when(age < 0, F.lit(NEGATIVE_AGE))
        .when(age >= MAX_AGE_EXCLUSIVE, F.lit(AGE_TOO_OLD))
    )


def parse_persons(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``first_name``, ``last_name``, ``age`` and ``error`` parsed from ``line``.

    The parse is staged so that the split, the trims and the digit
    translation each run once per row: the checks are assembled from the
    fields produced by the previous stage, then wrapped in a generator so a
    later filter on ``error`` is evaluated on the finished columns instead of
    being pushed down and re-deriving them.
    """
    keep = [c for c in df.columns if c != line]
    fields = "__fields"
    s1 = df.select(*keep, F.col(line).isNull().alias("__null"),
                   F.split(F.rtrim(F.col(line), F.lit(",")), ",", -1).alias(fields))
    s2 = s1.select(
        *keep, "__null", F.size(fields).alias("__n"),
        trim_control(F.get(F.col(fields), 0)).alias("__f1"),
        trim_control(F.get(F.col(fields), 1)).alias("__f2"),
        F.translate(trim_control(F.get(F.col(fields), 2)), UNICODE_DIGITS, ASCII_VALUES).alias("__f3"),
    )
    s3 = s2.select(
        *keep, "__null", "__n", "__f1", "__f2",
        F.when(F.col("__f3").rlike(r"^[+-]?[0-9]+\z"), F.col("__f3").try_cast("int")).alias("__age"),
    )
    err = _error(F.col("__null") | (F.col("__n") != 3), F.col("__age"), F.col("__f1"), F.col("__f2"))
    valid = err.isNull()
    parsed = F.struct(
        F.when(valid, F.col("__f1")).alias("first_name"),
        F.when(valid, F.col("__f2")).alias("last_name"),
        F.when(valid, F.col("__age")).alias("age"),
        err.alias("error"),
    )
    return s3.select(*keep, F.inline(F.array(parsed)))


def is_placeholder(first: Column | str, last: Column | str, age: Column | str) -> Column:
    """The exact placeholder person; case matters, so ``unknown,Unknown,0`` is a real person."""
    f, l, a = PLACEHOLDER
    return (col(first) == f) & (col(last) == l) & (col(age) == a)


def rejection_message(line: str) -> Column:
    """The log line for a rejected person line (``seq``, ``error`` and the raw ``line``)."""
    return F.format_string("Rejected person line %d (%s): %s", "seq", "error", F.coalesce(line, F.lit("<no payload>")))
