"""Text column functions.

Strings are handled by code point: ``length``, ``reverse`` and ``substring``
in Spark already count code points, so ``'a😀'`` has length 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character from U+0000 to U+0020 at both ends.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters U+0000 to U+0020 (Java ``trim``)."""
    return F.btrim(col(c), F.lit(_EDGE_CONTROL))


def is_blank(c: Column | str) -> Column:
    """True when nothing but U+0000 to U+0020 characters remains after trimming."""
    return ~col(c).rlike(r"[^\x00-\x20]")


def code_points(c: Column | str) -> Column:
    """Array of the string's code points as one-character strings; '' gives []."""
    return F.regexp_extract_all(col(c), F.lit("(?s)."), 0)


def chars_except(c: Column | str, keep: list[str]) -> Column:
    """Code points of a line, except that lines equal to a ``keep`` entry stay whole."""
    c = col(c)
    return F.when(c.isin(*keep), F.array(c)).otherwise(code_points(c))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first code point when its upper or title case is a single character.

    ``'hELLO wORLD'`` becomes ``'HELLO wORLD'``; ``'ß'`` stays (its upper case is
    two letters) and ``'ǆ'`` becomes ``'Ǆ'``.  The rest of the line is unchanged.
    """
    c = col(c)
    first = F.substring(c, 1, 1)
    upper, title = F.upper(first), F.initcap(first)
    single = F.when(F.length(upper) == 1, upper).when(F.length(title) == 1, title).otherwise(first)
    return F.concat(single, F.substr(c, F.lit(2)))


def space_words(c: Column | str) -> Column:
    """Split on single spaces like Java ``split(" ")``.

    Leading and inner empty pieces stay, trailing ones go; an empty line gives
    one empty word and a line of only spaces gives none.  Tabs are not separators.
    """
    c = col(c)
    return F.when(c.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(c), " ", -1)
    )


def first_token(c: Column | str) -> Column:
    """Text before the first space U+0020, or the whole line; null for all-space lines."""
    c = col(c)
    return F.when(c.rlike(r"^ +\z"), F.lit(None).cast("string")).otherwise(F.substring_index(c, " ", 1))


def prefix(c: Column | str, n: int = 2) -> Column:
    """First ``n`` code points, or the whole string when shorter."""
    return F.substring(col(c), 1, n)
