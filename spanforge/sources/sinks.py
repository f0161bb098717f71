"""Rollup sinks, historical backfill and scrape history pruning.

Rollups are written as Parquet partitioned by UTC ``Day``. New data is
appended; a backfill recomputes whole days from the raw table and replaces
exactly those day partitions (dynamic partition overwrite), so a backfill that
fails half-way is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.rollups import SERVICE_OVERVIEW_HOURLY
from ..functions import columns as C
from ..session import scratch_dir
from .tables import tables

# Scrape checks are kept for one day.
SCRAPE_RETENTION_HOURS = 24


def backfill_rollup(
    spark: SparkSession,
    raw: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    raw_time_col: str,
    rollup_time_col: str,
    target: str,
    days: list[dt.date] | None = None,
    days_per_chunk: int = 7,
) -> list[dt.date]:
    """Recompute a rollup from ``raw`` for whole UTC days and replace those days in ``target``.

    ``build`` turns raw rows into rollup rows whose ``rollup_time_col`` falls
    in the same UTC day as the raw rows (hour or minute buckets). Days are
    taken in chunks of ``days_per_chunk``; each chunk reads only its own time
    range (the bound reaches the Parquet scan) and overwrites only its own day
    partitions. Returns the days written.
    """
    if days is None:
        days = sorted(r["d"] for r in raw.select(C.utc_date(raw_time_col).alias("d")).distinct().collect() if r["d"] is not None)
    for i in range(0, len(days), days_per_chunk):
        chunk = days[i:i + days_per_chunk]
        lo = dt.datetime.combine(chunk[0], dt.time())
        hi = dt.datetime.combine(chunk[-1], dt.time()) + dt.timedelta(days=1)
        rows = raw.filter((F.col(raw_time_col) >= F.lit(lo)) & (F.col(raw_time_col) < F.lit(hi)))
        rows = rows.filter(C.utc_date(raw_time_col).isin(*chunk))
        out = build(rows).withColumn("Day", C.utc_date(rollup_time_col))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Day").parquet(target)
    return days


def service_overview_backfill(spark: SparkSession, source, target: str | None = None, days_per_chunk: int = 7) -> DataFrame:
    """Backfill the hourly service rollup from the span table day chunk by day
    chunk, and read the written rollup back."""
    spans = tables(spark, source).spans
    root = target or f"{scratch_dir(spark, 'backfill')}/service_overview_hourly"
    backfill_rollup(spark, spans, SERVICE_OVERVIEW_HOURLY.run, "Timestamp", "Hour", root, days_per_chunk=days_per_chunk)
    return spark.read.parquet(root).drop("Day")


def prune_history(
    df: DataFrame,
    target_cols: list[str],
    time_col: str,
    now,
    max_age: dt.timedelta,
    max_rows: int | None = None,
) -> DataFrame:
    """Rows younger than ``max_age`` before ``now``. With ``max_rows``, per target
    only those at least as new as its ``max_rows``-th newest row (rows tied with
    that boundary are kept). ``rank() <= n`` is planned as a per-partition group
    limit ahead of the shuffle, so a target with a huge history ships at most
    its newest rows per input partition."""
    young = df.filter(F.col(time_col) >= F.lit(now).cast("timestamp") - F.lit(max_age))
    if max_rows is None:
        return young
    w = Window.partitionBy(*target_cols).orderBy(F.col(time_col).desc())
    return young.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") <= max_rows).drop("__rank")


def scrape_history_prune(
    spark: SparkSession,
    source,
    now=None,
    retention_hours: int = SCRAPE_RETENTION_HOURS,
    max_rows: int | None = None,
) -> DataFrame:
    """Scrape check rows that survive retention: the last day before ``now``
    (default: the newest scrape), with ``max_rows`` at most so many newest per target."""
    scrapes = tables(spark, source).scrape_bodies
    if now is None:
        now = scrapes.agg(F.max("scraped_at").alias("m")).first()["m"]
    return prune_history(scrapes, ["OrgId", "target_url"], "scraped_at", now, dt.timedelta(hours=retention_hours), max_rows)
