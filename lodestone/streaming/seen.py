"""Exactly-once reading of message topics with a small state: ranges of offsets instead of single records.

A topic partition numbers its records in order, so what a stream has seen of it is mostly one unbroken run of
offsets. The state keeps such runs, not one key per record: over an ordered stream it stays at a few numbers
per partition, however long the stream is. A record that arrives before its neighbours opens a run of its own
until the gap closes; an offset that never arrives keeps its gap open.

Offsets are dealt over ``STRIPES`` keys in turns of ``TURN``, so that one busy topic partition is read by
several tasks. Within its stripe, a record's place is numbered without gaps again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STRIPES = 8
TURN = 1024


def unseen(places: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which ``places`` lie in none of ``runs``, rows of ``[start, end)`` by start."""
    before = np.searchsorted(runs[:, 0], places, side="right") - 1
    return (before < 0) | (places >= np.append(runs[:, 1], 0)[before])


def with_places(places: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """``runs`` extended by new ``places``; runs that touch become one."""
    both = np.concatenate([runs, np.stack([places, places + 1], axis=1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    if not len(both):
        return both
    starts = np.flatnonzero(np.append(True, both[1:, 0] > both[:-1, 1]))
    return np.stack([both[starts, 0], both[np.append(starts[1:], len(both)) - 1, 1]], axis=1)


def _keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    runs = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for batch in batches:
        places = batch["_place"].to_numpy()
        new = unseen(places, runs) & ~batch["_place"].duplicated().to_numpy()
        runs = with_places(places[new], runs)
        if new.any():
            yield batch.loc[new].drop(columns=["_stripe", "_place"])
    state.update((runs.tobytes(),))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each record of a stream once per ``(topic, partition, offset)``, when it first arrives.

    Of copies within one micro-batch, any one is kept. Works across restarts from a checkpoint.
    """
    turn = F.floor(F.col("offset") / TURN)
    placed = messages.withColumn("_stripe", turn % STRIPES).withColumn(
        "_place", F.floor(turn / STRIPES) * TURN + F.col("offset") % TURN
    )
    return placed.groupBy("topic", "partition", "_stripe").applyInPandasWithState(
        _keep_first, messages.schema, "runs binary", "append", GroupStateTimeout.NoTimeout
    )
