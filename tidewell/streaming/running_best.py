"""Running arg-max per key on a stream: after every row, the best row so far for its key.

Analytic windows are not allowed on streams, so the running state lives in
``applyInPandasWithState``: each micro-batch hands a key's new rows to Python
as one Arrow batch, the rows are replayed in ``seq`` order against the stored
best row, and one output row is emitted per input row.  Results equal the
batch ``operators.prefix.running`` as long as each key's seq rises from one
micro-batch to the next, which holds for feeds landed in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def running_best(
    stream: DataFrame,
    key: str,
    score: str,
    payload: list[str],
    out_schema: str,
    winner_prefix: str = "",
) -> DataFrame:
    """Add the running best row per ``key``: highest ``score``, earliest ``seq`` on a tie.

    Output columns are ``seq``, ``key`` and, for the winner, ``winner_seq``, the
    ``payload`` columns and ``score`` (``out_schema`` names them in that order).
    """
    cols = ["seq", key, score, *payload]
    state_schema = f"best_seq long, best_score long, {', '.join(f'p{i} string' for i in range(len(payload)))}"

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("seq", kind="stable").reset_index(drop=True)
        if state.exists:
            saved = state.get
            prev_seq, prev_score, prev_payload = saved[0], saved[1], list(saved[2:])
        else:
            prev_seq, prev_score, prev_payload = None, None, [None] * len(payload)
        scores = rows[score].to_numpy(dtype="int64")
        floor = np.iinfo("int64").min if prev_score is None else prev_score
        # best score strictly before each row; a row wins only by beating it
        before = np.maximum.accumulate(np.concatenate([[floor], scores]))[:-1]
        wins = scores > before
        if prev_score is None:
            wins[0] = True
        last_win = np.maximum.accumulate(np.where(wins, np.arange(len(rows)), -1))
        from_state = last_win < 0
        pick = np.where(from_state, 0, last_win)
        out = pd.DataFrame({"seq": rows["seq"].to_numpy(), key: rows[key].to_numpy()})
        out["winner_seq"] = np.where(from_state, prev_seq if prev_seq is not None else -1, rows["seq"].to_numpy()[pick])
        for i, p in enumerate(payload):
            out[p] = np.where(from_state, prev_payload[i], rows[p].to_numpy()[pick])
        out[score] = np.where(from_state, floor, scores[pick])
        last = out.iloc[-1]
        state.update((int(last["winner_seq"]), int(last[score]), *[None if last[p] is None else str(last[p]) for p in payload]))
        yield out

    return stream.select(*cols).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
