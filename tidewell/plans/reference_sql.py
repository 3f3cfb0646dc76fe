"""Reference SQL (DuckDB dialect) stating what each job returns, used as an independent test.

Each statement reads the feed tables as views named after them and returns
the job's columns, with times as UTC timestamps.  They are written for
clarity, not speed: rolling results use plain window functions over whole
partitions.  Statements are ``sql/<job name>.sql``; a ``{{name}}`` marker is
replaced by ``sql/fragments/<name>.sql`` (shared sub-queries such as the
person checks).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = SQL_DIR / "fragments"
_MARKER = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str) -> str:
    return _MARKER.sub(lambda m: _expand((FRAGMENTS / f"{m.group(1)}.sql").read_text()), text)


def statement(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def all_statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
