"""Dedup of readings with a lifetime for each key, as an alternative to a watermark.

A watermark bounds the state by dropping late readings, whether they are new or not.  Here, a key
is forgotten some time after its group last had news, so a late reading is never lost.  A copy that
arrives after that is kept once more; the uniqueness check of silver finds it.

The instants of one asset and hour share one entry of the state, so there is one look-up for many
readings.  Copies within a batch of rows go before the shuffle.  So records that can't be decoded,
which all have the same empty key, don't meet in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

MICROS_PER_HOUR = 3_600_000_000
#: Stands for a missing time, as pandas turns whole numbers with nulls among them into fractions.
NO_TIME = -(1 << 62)


def first_of_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with one row for each ``asset_id`` and ``at``."""
    for batch in batches:
        keys = pa.table({"asset_id": batch["asset_id"], "at": batch["at"], "row": np.arange(batch.num_rows)})
        yield batch.take(keys.group_by(["asset_id", "at"]).aggregate([("row", "min")])["row_min"].combine_chunks())


class SeenReadings(StatefulProcessor):
    """Passes on the rows of an asset and hour whose instants have not been seen."""

    def __init__(self, lifetime: dt.timedelta):
        self._lifetime = lifetime // dt.timedelta(milliseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "instants binary", self._lifetime)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self._seen.get()
        seen = np.frombuffer(state[0], dtype=np.int64) if state else np.zeros(0, dtype=np.int64)
        for frame in rows:
            instants = frame["at"].to_numpy()
            new, first = np.unique(instants, return_index=True)
            first = np.sort(first[~np.isin(new, seen)])
            if len(first):
                seen = np.union1d(seen, instants[first])
                yield frame.iloc[first].drop(columns="hour")
        self._seen.update((seen.tobytes(),))

    def close(self) -> None:
        pass


def drop_seen(readings: DataFrame, lifetime: dt.timedelta) -> DataFrame:
    """A stream of cleaned readings with one row per (asset_id, event_ts), null equal to null.

    The state needs the RocksDB provider.
    """
    columns = readings.columns
    # Times travel as numbers, as pandas has no years beyond 2262.
    timed = readings.withColumn("at", F.coalesce(F.unix_micros("event_ts"), F.lit(NO_TIME))).drop("event_ts")
    once = timed.mapInArrow(first_of_each, timed.schema)
    groups = once.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR)).groupBy("asset_id", "hour")
    kept = groups.transformWithStateInPandas(SeenReadings(lifetime), timed.schema, "Append", "ProcessingTime")
    return kept.withColumn("event_ts", F.timestamp_micros(F.nullif("at", F.lit(NO_TIME)))).select(*columns)
