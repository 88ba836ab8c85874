"""Skew-safe ordered work per visitor.

Sessions, gaps and attribution need each visitor's events in time order.  A
window partitioned by visitor alone sends all events of a visitor to one
task, and one synthetic monitor or crawler id can hold a large share of all
rows.  These helpers cut every visitor's timeline into *slices*: windows are
partitioned by (visitor, slice), and results that cross a slice boundary are
carried over through a small per-slice summary (at most one row per slice).

Slices are hourly by default.  Hours that hold more than ``max_rows`` events
of one visitor are split further into equal sub-intervals.  Such hot hours are
found from a sample of the rows; the sample only chooses the slicing, every
row is still processed, so results are exact whatever the sample holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROS_PER_HOUR

# Slice ids are hour * SUBSLICES + part.  An hour can be split down to single
# microseconds, so only events at one instant stay together whatever their number.
SUBSLICES = MICROS_PER_HOUR
# With more parts than this, a task that deals rows out holds all of them in memory.
MAX_PARTS = 200


def null_safe_on(keys, left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


@dataclass(frozen=True)
class TimeSlicer:
    """Assigns every row a slice id that grows with time within a key."""

    width_micros: int = MICROS_PER_HOUR
    max_rows: int = 1_000_000
    sample_fraction: float = 0.01
    max_hot_slices: int = 100_000
    task_rows: int = 500_000
    seed: int = 17

    def _base(self, ts: str) -> Column:
        return F.floor(F.unix_micros(F.col(ts)) / F.lit(self.width_micros))

    def hot_slices(self, df: DataFrame, keys, ts: str):
        """Hours that need sub-slicing, as ``(table, broadcastable)`` or None.

        The table has columns (keys..., _base, _k).  It is collected only when
        it has at most ``max_hot_slices`` rows; a larger one stays distributed
        and is joined with a shuffle.
        """
        if self.max_rows is None or self.sample_fraction <= 0:
            return None
        threshold = self.max_rows * self.sample_fraction
        sampled = (
            df.select(*keys, ts)
            .where(F.col(ts).isNotNull())
            .sample(fraction=self.sample_fraction, seed=self.seed)
            .groupBy(*keys, self._base(ts).alias("_base"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > F.lit(threshold))
            .select(
                *keys,
                "_base",
                F.least(F.ceil(F.col("_n") / F.lit(threshold)), F.lit(SUBSLICES)).cast("long").alias("_k"),
            )
        )
        rows = sampled.limit(self.max_hot_slices + 1).collect()
        if not rows:
            return None
        if len(rows) > self.max_hot_slices:
            return sampled, False
        return df.sparkSession.createDataFrame(rows, sampled.schema), True

    def apply(self, df: DataFrame, keys, ts: str, hot=None, name: str = "_slice") -> DataFrame:
        """Add slice column ``name`` computed from ``ts`` (NULL ts gives NULL)."""
        base = self._base(ts)
        if hot is None:
            return df.withColumn(name, base * F.lit(SUBSLICES))
        table, broadcastable = hot
        joined_keys = list(keys) + ["_base"]
        left = df.withColumn("_base", base)
        h = table.select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(joined_keys)], "_k")
        h = F.broadcast(h) if broadcastable else h
        cond = None
        for i, k in enumerate(joined_keys):
            c = left[k].eqNullSafe(h[f"_h{i}"])
            cond = c if cond is None else cond & c
        out = left.join(h, cond, "left").drop(*[f"_h{i}" for i in range(len(joined_keys))])
        offset = F.unix_micros(F.col(ts)) - F.col("_base") * F.lit(self.width_micros)
        sub = F.coalesce(F.floor(offset * F.col("_k") / F.lit(self.width_micros)), F.lit(0))
        return out.withColumn(name, F.col("_base") * F.lit(SUBSLICES) + sub).drop("_base", "_k")

    def slice_of(self, df: DataFrame, keys, ts: str, name: str = "_slice") -> DataFrame:
        """Fit the hot hours on ``df`` and add the slice column."""
        return self.apply(df, keys, ts, self.hot_slices(df, keys, ts), name)

    def dealt(self, rows: DataFrame, size: int, *by: str) -> DataFrame:
        """Deal ``size`` rows by the columns ``by`` so that a task sorts about ``task_rows``.

        Few rows are left as they are, as Spark then gives every core a part.
        """
        tasks = min(ceil_div(size, self.task_rows), MAX_PARTS)
        return rows.repartition(tasks, *by) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


DEFAULT_SLICER = TimeSlicer()


def line_block(line: str, block_lines: int = 1_000_000) -> Column:
    """Block of a file by line number, for scans in delivery order."""
    return F.floor(F.col(line) / F.lit(block_lines))


def ceil_div(a: int, b: int) -> int:
    return int(math.ceil(a / b))
