"""Scheduled maintenance: KPI upserts, rollup refresh and rebuild, retention, registry updates.

All of them rewrite whole time partitions of a store; none rewrites a path
that its own plan reads (merged partitions are staged through a reliable
checkpoint first), and re-running any of them with the same inputs leaves
the store as it was after the first run.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.time import (
    MICROS_PER_HOUR,
    instant_micros,
    interval_micros,
    ts_lit,
)
from gridlens.operators.resolution import mark_resolved
from gridlens.operators.rollups import hourly_kpis, last_completed_hour
from gridlens.sources.store import PartitionedStore, stage_rows

log = logging.getLogger(__name__)

KPI_KEYS = ["bucket", "sensor_id"]


def _as_datetime(us: int) -> _dt.datetime:
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=us)


def upsert_partitions(store: PartitionedStore, fresh: DataFrame, keys: list[str]) -> None:
    """Upsert ``fresh`` into the store: matches on ``keys`` are replaced, the rest inserted.

    Only the partitions that ``fresh`` touches are rewritten; their other
    rows are carried over.  Nothing is deleted.  ``fresh`` is read three times, so
    stage or cache it first.
    """
    part = store.partition_col
    existing = store.read()
    touched = fresh.select(part).distinct()
    carried = (
        existing.join(touched, part, "left_semi")
        .join(fresh.select(*keys), keys, "left_anti")
    )
    merged = carried.unionByName(fresh.select(*existing.columns))
    store.replace(merged, stage=True)


def hourly_kpi_refresh(store: PartitionedStore, readings: DataFrame, alerts: DataFrame,
                       as_of) -> DataFrame:
    """Compute the last completed hour's KPIs and upsert them; returns the whole KPI table."""
    bucket_us = last_completed_hour(as_of)
    fresh = stage_rows(hourly_kpis(readings, alerts, bucket_us))
    upsert_partitions(store, fresh, KPI_KEYS)
    log.info("upserted KPIs of the hour from %s", _as_datetime(bucket_us).isoformat())
    return store.read()


def kpi_backfill(store: PartitionedStore, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Recompute KPIs for every hour with readings and upsert them; returns the whole table."""
    upsert_partitions(store, stage_rows(hourly_kpis(readings, alerts)), KPI_KEYS)
    return store.read()


def refresh_window(as_of, start_offset: str, end_offset: str, width: str) -> list[int]:
    """Starts of the buckets lying wholly within ``[as_of - start, as_of - end)``."""
    w = interval_micros(width)
    lo = instant_micros(as_of) - interval_micros(start_offset)
    hi = instant_micros(as_of) - interval_micros(end_offset)
    first = -((-lo) // w) * w
    last_end = (hi // w) * w
    return list(range(first, last_end, w)) if last_end > first else []


def replace_buckets(store: PartitionedStore, fresh: DataFrame,
                    stale: Callable[[_dt.datetime], bool]) -> None:
    """Write the buckets of ``fresh``, then drop the stored buckets that are ``stale`` and not among them.

    A run that stops in between leaves every bucket with old or new rows, and
    the next run finishes the work.
    """
    fresh = stage_rows(fresh)
    written = {row[0] for row in fresh.select(F.unix_micros(store.partition_col)).distinct().collect()}
    store.replace(fresh)
    store.clear([b for b in store.partitions() if stale(b) and instant_micros(b) not in written])


def refresh_rollup(store: PartitionedStore, readings: DataFrame,
                   rollup: Callable[[DataFrame], DataFrame], as_of, start_offset: str,
                   end_offset: str, width: str) -> DataFrame:
    """Recompute the buckets wholly inside the refresh window; keep every other stored bucket.

    A refreshed bucket without readings ends up empty.  Late readings
    reach a bucket only while it is inside the window.
    """
    buckets = refresh_window(as_of, start_offset, end_offset, width)
    if buckets:
        lo, hi = buckets[0], buckets[-1] + interval_micros(width)
        window = readings.where((F.col("time") >= ts_lit(lo)) & (F.col("time") < ts_lit(hi)))
        replace_buckets(store, rollup(window), {_as_datetime(b) for b in buckets}.__contains__)
    return store.read()


def rebuild_rollup(store: PartitionedStore, readings: DataFrame,
                   rollup: Callable[[DataFrame], DataFrame], as_of,
                   keep: str = "90 days") -> DataFrame:
    """Rebuild the rollup over all time, keeping buckets that start before the retention horizon.

    Those buckets summarize readings that have expired, so recomputing them
    would erase history; they are neither read nor written.
    """
    horizon = instant_micros(as_of) - interval_micros(keep)
    part = store.partition_col
    fresh = rollup(readings.where(F.col("time") >= ts_lit(horizon))).where(
        F.col(part) >= ts_lit(horizon)
    )
    replace_buckets(store, fresh, lambda bucket: instant_micros(bucket) >= horizon)
    return store.read()


def expired_chunks(store: PartitionedStore, as_of, keep: str = "90 days",
                   width: int = MICROS_PER_HOUR) -> list[_dt.datetime]:
    """Chunks lying wholly before ``as_of - keep``: ``chunk + width <= horizon``."""
    horizon = instant_micros(as_of) - interval_micros(keep)
    return [p for p in store.partitions() if instant_micros(p) + width <= horizon]


def apply_retention(store: PartitionedStore, as_of, keep: str = "90 days") -> list[_dt.datetime]:
    """Expire raw readings by whole chunk; alerts and rollups are other stores and stay.

    Returns the chunks that were expired.
    """
    gone = expired_chunks(store, as_of, keep)
    store.clear(gone)
    log.info("expired %d chunks before %s", len(gone), _as_datetime(
        instant_micros(as_of) - interval_micros(keep)).isoformat())
    return gone


def compact_closed_hours(store: PartitionedStore, as_of) -> DataFrame:
    """Merge the files of each hour chunk that has ended; open hours keep theirs.

    A merged chunk is one file, sorted by meter and newest reading first.  Chunks
    that are one file already are left alone, so a second run changes nothing.
    Loads must lay their rows out in that order themselves (``layout_hourly``).
    Returns chunk, closed, row_count, files_before and files_after.
    """
    end = instant_micros(as_of)
    before = stage_rows(store.chunk_files())
    closed = F.unix_micros("chunk") + F.lit(MICROS_PER_HOUR) <= F.lit(end)
    scattered = [ts_lit(us) for (us,) in before.where(closed & (F.col("files") > 1)).select(F.unix_micros("chunk")).collect()]
    if scattered:
        order = [F.col("chunk"), F.col("sensor_id"), F.col("time").desc()]
        rows = stage_rows(store.read().where(F.col("chunk").isin(scattered)))
        # all rows of an hour go to one task, which sorts them on disk if need be
        store.replace(rows.repartition("chunk").sortWithinPartitions(*order), rebalance=False)
    after = store.chunk_files()
    return after.join(before.select("chunk", F.col("files").alias("files_before")), "chunk").select(
        "chunk", closed.alias("closed"), F.col("rows").alias("row_count"), "files_before", F.col("files").alias("files_after")
    )


def resolve_alerts(store: PartitionedStore, readings: DataFrame, as_of, quiet: str = "60 minutes") -> DataFrame:
    """Close the alerts in the log whose meter is back to normal; returns the whole log with ``just_resolved``.

    Only partitions in which an alert closes are written again.  A second run at
    the same instant closes nothing more.
    """
    marked = stage_rows(mark_resolved(store.read(), readings, as_of, quiet))
    changed = marked.where("just_resolved").select(*store.part_cols).distinct()
    store.replace(marked.join(changed, store.part_cols, "left_semi").drop("just_resolved"))
    return marked.drop(*store.part_cols)
