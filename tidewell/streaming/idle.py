"""Hourly counts per key that still close when a key goes quiet.

An event-time window closes only when later data moves the watermark past
it, so on a quiet feed the last hours stay open.  Here each key keeps its open
hours in state; an hour is emitted when the watermark passes its end
(``closed_by="watermark"``) or, if the key receives nothing for ``idle`` of
processing time, all its open hours are emitted and the state is cleared
(``closed_by="idle"``).  A late tweet for an hour already emitted starts a new
count for it, so the sum of emitted counts per (key, hour) is the full count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

HOUR_MS = 3_600_000
OUT_SCHEMA = "user_id string, hour_start_ms long, tweet_count long, closed_by string"
STATE_SCHEMA = "hours array<long>, counts array<long>"


def idle_flush_counts(tweets: DataFrame, idle_ms: int, key: str = "user_id") -> DataFrame:
    """Emit (key, hour, count, closed_by) rows as hours close by watermark or by idleness.

    ``tweets`` needs ``key`` and ``created_at`` and a watermark on ``created_at``.
    """

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = key_value[0]
        if state.hasTimedOut:
            hours, counts = state.get
            state.remove()
            yield pd.DataFrame({"user_id": [user] * len(hours), "hour_start_ms": list(hours),
                                "tweet_count": list(counts), "closed_by": ["idle"] * len(hours)})
            return
        open_counts: dict[int, int] = {}
        if state.exists:
            hours, counts = state.get
            open_counts = {int(h): int(c) for h, c in zip(hours, counts)}
        for batch in batches:
            ms = batch["created_at"].astype("datetime64[ms]").astype("int64").to_numpy()
            starts, n = np.unique(ms - np.mod(ms, HOUR_MS), return_counts=True)
            for h, c in zip(starts.tolist(), n.tolist()):
                open_counts[h] = open_counts.get(h, 0) + c
        watermark = state.getCurrentWatermarkMs()
        closed = {h: c for h, c in open_counts.items() if watermark > 0 and h + HOUR_MS <= watermark}
        remaining = {h: c for h, c in open_counts.items() if h not in closed}
        if remaining:
            state.update((sorted(remaining), [remaining[h] for h in sorted(remaining)]))
            state.setTimeoutDuration(idle_ms)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"user_id": [user] * len(closed), "hour_start_ms": list(closed),
                            "tweet_count": list(closed.values()), "closed_by": ["watermark"] * len(closed)})

    return tweets.select(key, "created_at").groupBy(key).applyInPandasWithState(
        step, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
