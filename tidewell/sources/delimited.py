"""Splitting delimited lines by a source's declared settings.

A line is cut at the field delimiter.  When the source declares a quote
character, a field wholly enclosed in it may contain the delimiter and loses
the enclosing quotes; otherwise quotes are ordinary characters.  Every field is
kept, empty ones included, so ``a,b,`` has three fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.text import col


def split_fields(line: Column | str, delimiter: str, quote: str | None = None) -> Column:
    """Array of the line's fields under ``delimiter`` and optional ``quote``."""
    line = col(line)
    d = re.escape(delimiter)
    if not quote:
        return F.split(line, d, -1)
    q = re.escape(quote)
    token = rf"(?:^|(?<={d}))(?:{q}[^{q}]*{q}(?={d}|\z)|[^{d}]*)"
    enclosed = rf"(?s)^{q}.*{q}\z"
    raw = F.regexp_extract_all(line, F.lit(token), 0)
    return F.transform(
        raw, lambda x: F.when(x.rlike(enclosed), x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)
    )


def by_value(settings: dict[int, object]) -> dict[object, list[int]]:
    """The ids that share each setting."""
    out: dict[object, list[int]] = {}
    for sid, setting in settings.items():
        out.setdefault(setting, []).append(sid)
    return out


def split_by_setting(line: Column | str, source_id: Column | str, settings: dict[int, tuple[str, str | None]]) -> Column:
    """Fields of each line under the settings of its source, ``{source_id: (delimiter, quote)}``."""
    source_id = col(source_id)
    out = None
    for (delimiter, quote), ids in by_value(settings).items():
        branch = split_fields(line, delimiter, quote)
        out = F.when(source_id.isin(ids), branch) if out is None else out.when(source_id.isin(ids), branch)
    return out if out is not None else F.lit(None).cast("array<string>")
