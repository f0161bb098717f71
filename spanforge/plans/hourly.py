"""Hourly tables that are built once per finished hour and read back.

Each run builds only the hours that are missing, in batches that commit their
rows together with the number of raw rows that each hour had. An hour that has
grown since, by rows that arrived late, is built again and the newer version
replaces the older. A run that stops leaves no double rows: what was not
committed is not read and is built by the next run.

A report over any time range then reads stored hours where the range covers them
in full, and raw rows for the rest, so that every moment counts exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.batches import BatchTables, schema_of

HOUR = 3_600_000_000
EPOCH = dt.datetime(1970, 1, 1)

LEDGER = "Hour long, RawRows long, Batch string"

Range = tuple[int, int]


def utc_micros(moment: dt.datetime) -> int:
    """Microseconds since the epoch; a moment without a time zone is in UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (moment - EPOCH) // dt.timedelta(microseconds=1)


def within(time_col: str, ranges: Iterable[Range]) -> Column:
    """Whether a time lies in one of the half-open ranges, as bounds that a Parquet scan can use."""
    inside = F.lit(False)
    for start, end in ranges:
        inside = inside | ((F.col(time_col) >= F.timestamp_micros(F.lit(start))) & (F.col(time_col) < F.timestamp_micros(F.lit(end))))
    return inside


def joined_hours(hours: Iterable[int]) -> list[Range]:
    """Hours (counted from the epoch) as the fewest time ranges."""
    ranges: list[Range] = []
    for hour in sorted(hours):
        if ranges and ranges[-1][1] == hour * HOUR:
            ranges[-1] = (ranges[-1][0], (hour + 1) * HOUR)
        else:
            ranges.append((hour * HOUR, (hour + 1) * HOUR))
    return ranges


def split_range(start: int, end: int, stored: set[int]) -> tuple[list[int], list[Range]]:
    """The stored hours that lie wholly in ``[start, end)``, and the ranges that are left between them."""
    whole = [h for h in range(-(-start // HOUR), end // HOUR) if h in stored]
    rest, at = [], start
    for a, b in joined_hours(whole):
        if at < a:
            rest.append((at, a))
        at = b
    if at < end:
        rest.append((at, end))
    return whole, rest


class HourlyTable:
    """A stored table of rows with a column ``Hour``.

    ``build(raw, hours)`` returns the rows of some ``hours``, given as a function
    from the name of a time column to a filter. ``reach`` is how many hours apart
    raw rows can be that are combined into one result: when an hour grows, those
    within reach of it are built again too.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        build: Callable[[DataFrame, Callable[[str], Column]], DataFrame],
        time_col: str = "Timestamp",
        reach: int = 0,
        hours_at_once: int = 24 * 14,
    ):
        self.tables = BatchTables(spark, root)
        self.build = build
        self.time_col = time_col
        self.reach = reach
        self.hours_at_once = hours_at_once

    def stored_hours(self) -> dict[int, tuple[int, str]]:
        """Each finished hour with its raw rows and its newest batch. There is one entry an hour."""
        newest = self.tables.read("hours", LEDGER).groupBy("Hour").agg(F.max_by(F.struct("RawRows", "Batch"), "Batch").alias("entry"))
        return {r["Hour"]: (r["entry"]["RawRows"], r["entry"]["Batch"]) for r in newest.collect()}

    def fill(self, raw: DataFrame, start: int | None = None, end: int | None = None) -> list[int]:
        """Build the missing and grown hours that lie wholly in ``[start, end)``, by default all; returns them.

        ``end`` is also where finished hours end: pass the current time to leave the running hour out.
        """
        bounds = [(start if start is not None else -(2**62), end if end is not None else 2**62)]
        rows = raw.where(within(self.time_col, bounds)) if start is not None or end is not None else raw
        hour = F.floor(F.unix_micros(self.time_col) / F.lit(HOUR))
        counts = {r["h"]: r["n"] for r in rows.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("n")).collect() if r["h"] is not None}
        if not counts:
            return []
        whole = [h for h in range(min(counts), max(counts) + 1) if bounds[0][0] <= h * HOUR and (h + 1) * HOUR <= bounds[0][1]]
        stored = self.stored_hours()
        grown = {h for h in whole if h in stored and counts.get(h, 0) > stored[h][0]}
        near = {h + d for h in grown for d in range(-self.reach, self.reach + 1)}
        todo = [h for h in whole if h not in stored or h in near]
        for at in range(0, len(todo), self.hours_at_once):
            some = todo[at:at + self.hours_at_once]
            batch = self.tables.new_batch()
            ranges = joined_hours(some)
            built = self.build(raw, lambda column: within(column, ranges))
            self.tables.write(batch, "rows", built, "Hour", by_tenant=False)
            ledger = self.tables.spark.createDataFrame([(h, counts.get(h, 0)) for h in some], "Hour long, RawRows long")
            self.tables.write(batch, "hours", ledger.coalesce(1))
            self.tables.commit(batch)
        return todo

    def rows(self, raw: DataFrame, hours: Iterable[int] | None = None) -> DataFrame:
        """The stored rows of ``hours``, by default of all finished ones."""
        stored = self.stored_hours()
        chosen = sorted(stored if hours is None else set(hours) & set(stored))
        like = self.build(raw, lambda column: F.lit(False))
        columns = like.columns
        rows = self.tables.read("rows", schema_of(like, "Batch string", "Day date"))
        if not chosen:
            return rows.limit(0).select(*columns)
        days = sorted({(EPOCH + dt.timedelta(hours=h)).date() for h in chosen})
        rows = rows.where(F.col("Day").between(days[0], days[-1]) & within("Hour", joined_hours(chosen)))
        # Of an hour that was built again only the newest batch counts.
        valid = self.tables.spark.createDataFrame([(h, stored[h][1]) for h in chosen], "__hour long, Batch string")
        hour = F.floor(F.unix_micros("Hour") / F.lit(HOUR))
        return rows.withColumn("__hour", hour).join(F.broadcast(valid), ["__hour", "Batch"], "left_semi").select(*columns)
