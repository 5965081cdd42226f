"""Deliveries of a stored event table as files, and each event's first delivery.

A producer sends events in numbered deliveries (``micro_batch_id``). Events arrive late and
repeatedly, and files may be listed in another order than they were written in. The jobs
built on :func:`first_delivery_changes` depend on the delivery numbers alone, so any order
and any grouping of files into triggers gives the same result.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Event numbers that differ only in this many low bits share one piece of state.
BLOCK_BITS = 12
SEEN = np.dtype([("event_id", "<i8"), ("event_micros", "<i8"), ("micro_batch_id", "<i4"), ("PULocationID", "<i4")])
NO_ZONE = -(1 << 31)
CHANGE_SCHEMA = "event_id long, event_micros long, micro_batch_id int, PULocationID int, change int"


def deliver(events: DataFrame, folder: str, files: int = 8) -> None:
    """Append events to ``folder`` as about ``files`` files of whole deliveries, for a stream to read.

    Works on any file system that Spark writes to.
    """
    events.repartitionByRange(files, "micro_batch_id").write.mode("append").parquet(folder)


def deliver_in_halves(events: DataFrame, folder: str, drain: Callable[[], None]) -> None:
    """Deliver the earlier half of the deliveries, ``drain`` the stream, then do the same with the rest.

    The second call of ``drain`` has to resume where the first one stopped.
    """
    middle = events.select("micro_batch_id").distinct().agg(F.percentile_approx("micro_batch_id", 0.5)).first()[0]
    early = F.col("micro_batch_id") <= (middle if middle is not None else 0)
    for part in (early, ~early):
        deliver(events.where(part), folder)
        drain()


def _merge(seen: np.ndarray, frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add delivered rows to the first deliveries seen so far.

    Gives the new first deliveries, those added and those that they replace.
    """
    rows = np.empty(len(frame), dtype=SEEN)
    for name in SEEN.names:
        rows[name] = frame[name].fillna(NO_ZONE) if name == "PULocationID" else frame[name]
    rows = rows[np.lexsort((rows["micro_batch_id"], rows["event_id"]))]
    rows = rows[np.r_[True, rows["event_id"][1:] != rows["event_id"][:-1]]]
    at = np.searchsorted(seen["event_id"], rows["event_id"])
    known = at < len(seen)
    known[known] = seen["event_id"][at[known]] == rows["event_id"][known]
    earlier = known.copy()
    earlier[known] = rows["micro_batch_id"][known] < seen["micro_batch_id"][at[known]]
    replaced = seen[at[earlier]]
    seen = seen.copy()
    seen[at[earlier]] = rows[earlier]
    seen = np.insert(seen, at[~known], rows[~known])
    return seen, rows[~known | earlier], replaced


def _track(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.frombuffer(state.get[0], dtype=SEEN) if state.exists else np.empty(0, dtype=SEEN)
    for frame in frames:
        if not len(frame):
            continue
        seen, added, replaced = _merge(seen, frame)
        out = pd.DataFrame(np.concatenate([added, replaced]))
        out["PULocationID"] = out["PULocationID"].astype("Int32").mask(out["PULocationID"] == NO_ZONE)
        out["change"] = np.repeat(np.array([1, -1], dtype=np.int32), [len(added), len(replaced)])
        yield out
    state.update((seen.tobytes(),))


def first_delivery_changes(events: DataFrame) -> DataFrame:
    """Stream the first delivery of each event: the one with the lowest ``micro_batch_id``.

    Each event gives a row with ``change`` 1. If an earlier delivery turns up later, it gives
    another one, and the row that it replaces comes again with ``change`` -1. Adding up
    ``change`` therefore counts every event once, with the values of its first delivery.

    What has been seen is kept in the state store for good, as events may return at any time:
    24 bytes per event, in pieces of at most 4,096 neighbouring event numbers, so a trigger
    loads only the pieces that its events belong to.
    """
    slim = events.select(
        F.shiftright("event_id", BLOCK_BITS).alias("block"),
        "event_id",
        F.unix_micros("event_timestamp").alias("event_micros"),
        "micro_batch_id",
        "PULocationID",
    )
    return slim.groupBy("block").applyInPandasWithState(_track, CHANGE_SCHEMA, "seen binary", "update", GroupStateTimeout.NoTimeout)
