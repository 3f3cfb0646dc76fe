"""A user's own running reduce, fold or count trigger on a stream, with state per key.

The user supplies a step function.  It gets what is remembered of a key and the
key's next row, and returns what to remember and, if it likes, an output.  Rows are
handed over in order of ``seq``, and what is remembered survives stops and restarts.
Keys that have been quiet for long enough are forgotten without output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

#: Takes what is remembered (None for a new key) and a row; returns what to remember, and an output or None.
Step = Callable[[Any, tuple], tuple[Any, tuple | None]]

#: Groups of keys that share one piece of state.  Spark calls Python once per group, which costs milliseconds.
GROUPS = 512


def fold_by_key(
    rows: DataFrame,
    keys: list[str],
    step: Step,
    output: str,
    values: list[str],
    forget_seconds: int,
    time: str = "arrival_ts",
    once: bool = False,
) -> DataFrame:
    """The step function's outputs for a stream of ``rows``, with the ``keys``, ``seq`` and ``time`` of their rows.

    ``step`` sees ``seq``, ``at`` (``time`` in microseconds since the epoch), the
    keys and the columns ``values`` of each row.  It may remember whatever JSON can
    hold, and ``output`` declares what it returns.  ``time`` never falls as ``seq``
    rises, and files land in this order.  A key is forgotten once the stream is
    ``forget_seconds`` and a minute past its last row.  With ``once``, redelivered
    copies of a ``seq`` are passed over.

    The rows that one micro-batch holds of a group of keys are sorted in memory, so
    the micro-batches' size bounds what a busy key takes.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).alias("key_group")
    columns = [*keys, *[v for v in values if v not in keys]]
    timed = rows.select(group, "seq", time, F.unix_micros(time).alias("at"), *columns).withWatermark(time, "1 minute")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = StructType.fromDDL(", ".join([*[f"`{k}` {types[k]}" for k in keys], "seq long", "at long", output]))

    def run(_: tuple, batches: Iterator[pd.DataFrame], saved: GroupState) -> Iterator[pd.DataFrame]:
        if saved.hasTimedOut:  # all keys of the group have been quiet
            saved.remove()
            return
        # key -> (last seq, last time, what the step function remembers)
        known = {tuple(key): rest for key, *rest in json.loads(saved.get[0])} if saved.exists else {}
        found = []
        for row in pd.concat(list(batches)).sort_values("seq", kind="stable").itertuples(index=False, name="Row"):
            key = tuple(getattr(row, k) for k in keys)
            last_seq, _, remembered = known.get(key, (None, 0, None))
            if once and last_seq is not None and row.seq <= last_seq:
                continue
            remembered, result = step(remembered, row)
            known[key] = row.seq, row.at, remembered
            if result is not None:
                found.append((*key, row.seq, row.at, *result))
        watermark = saved.getCurrentWatermarkMs()
        left = [(key, *rest) for key, rest in known.items() if rest[1] // 1000 + 1000 * forget_seconds > watermark]
        latest = max((at for _, _, at, _ in left), default=0) // 1000 + 1000 * forget_seconds
        saved.update((json.dumps(left),))
        saved.setTimeoutTimestamp(max(latest, watermark + 1))
        if found:
            yield pd.DataFrame(found, columns=schema.names)

    found = timed.groupBy("key_group").applyInPandasWithState(
        run, schema, "known string", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(*keys, "seq", F.timestamp_micros("at").alias(time), *schema.names[len(keys) + 2 :])
