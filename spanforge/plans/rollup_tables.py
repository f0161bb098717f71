"""The hourly rollups as stored tables, and the reports that read them.

Every function takes the folder of its stored table as ``store``. A run fills in
what is missing there and returns the whole table; without a folder it starts an
empty table in the shared scratch folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions import sketch as S
from ..operators import metrics, rollups, servicemap
from ..operators.traces import spans_of
from ..session import scratch_dir
from .hourly import HourlyTable, split_range, utc_micros, within

#: Spans of one call can start up to this many hours apart.
CALL_HOURS = 1


def _rollup_table(spark: SparkSession, store: str | None, name: str, rollup: rollups.Rollup) -> HourlyTable:
    return HourlyTable(spark, store or scratch_dir(spark, name), lambda raw, hours: rollup.partial_rows(raw.where(hours("Timestamp"))))


def _stored(spark: SparkSession, source, store: str | None, name: str, rollup: rollups.Rollup) -> DataFrame:
    spans = spans_of(spark, source)
    table = _rollup_table(spark, store, name, rollup)
    table.fill(spans)
    return rollup.finalize(table.rows(spans))


def service_overview_hourly(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Hourly entry-span rollup per service, environment, namespace and commit."""
    return _stored(spark, source, store, "service-overview-hourly", rollups.SERVICE_OVERVIEW_HOURLY)


def traces_aggregates_hourly(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Weighted hourly span aggregates per service, span name, kind and status."""
    return _stored(spark, source, store, "traces-aggregates-hourly", rollups.TRACES_AGGREGATES_HOURLY)


def service_operations_hourly(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Per service and display name: a stored minute table, and the hourly table merged from it."""
    spans = spans_of(spark, source)
    root = store or scratch_dir(spark, "service-operations")

    def minutes(raw: DataFrame, hours) -> DataFrame:
        return rollups.SERVICE_OPERATIONS_MINUTELY.partial_rows(raw.where(hours("Timestamp"))).withColumn("Hour", C.hour_of("Minute"))

    minutely = HourlyTable(spark, f"{root}/minutes", minutes)
    minutely.fill(spans)

    def merged(raw: DataFrame, hours) -> DataFrame:
        return rollups.SERVICE_OPERATIONS_MINUTELY.merge(minutely.rows(raw).where(hours("Hour")), rollups.OPERATIONS_HOUR_KEYS)

    hourly = HourlyTable(spark, f"{root}/hours", merged)
    hourly.fill(spans)
    return rollups.finalize_operations(hourly.rows(spans), "Hour")


def _pairs_table(spark: SparkSession, store: str | None, name: str, summarise) -> HourlyTable:
    def build(raw: DataFrame, hours) -> DataFrame:
        return summarise(servicemap.call_pairs(raw, hours("Timestamp")))

    return HourlyTable(spark, store or scratch_dir(spark, name), build, reach=CALL_HOURS)


def service_map_edges_hourly(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Hourly service-to-service call edges. A finished hour is built again only if late spans reach it."""
    spans = spans_of(spark, source)
    table = _pairs_table(spark, store, "service-map-edges", servicemap.edges_hourly_from_pairs)
    table.fill(spans)
    return table.rows(spans)


def service_address_resolutions_hourly(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Which service answers each server address, per hour.

    A call whose answering span arrives late has no row at first. The late span
    makes its hour grow, so the next run repairs it and the hours next to it.
    """
    spans = spans_of(spark, source)
    table = _pairs_table(spark, store, "service-address-resolutions", servicemap.resolutions_from_pairs)
    table.fill(spans)
    return table.rows(spans)


def counter_rates_hourly(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Hourly increase and rate of all counters, from the stored first and last values of each hour.

    The result is that of :func:`spanforge.operators.metrics.metrics_rate`, but
    raw points are read only once, and again only for hours that grew.
    """
    points = metrics.points_of(spark, source)

    def build(raw: DataFrame, hours) -> DataFrame:
        return metrics.counter_hours(raw.where(hours("TimeUnix")))

    table = HourlyTable(spark, store or scratch_dir(spark, "counter-hours"), build, time_col="TimeUnix")
    table.fill(points)
    return metrics.rates_from_hours(table.rows(points))


REPORT_START, REPORT_END = dt.datetime(2026, 3, 4, 9, 17, 30), dt.datetime(2026, 3, 11, 16, 42, 10)


def service_range_report(spark: SparkSession, source, start: dt.datetime = REPORT_START, end: dt.datetime = REPORT_END, store: str | None = None) -> DataFrame:
    """Requests, errors and latency per service and environment from ``start`` to ``end``, both included.

    Whole hours come from the stored hourly rollup, which is filled in for them
    first; raw spans are read for the part-hours at both ends only.
    """
    first, last = utc_micros(start), utc_micros(end) + 1
    spans = spans_of(spark, source)
    rollup = rollups.SERVICE_OVERVIEW_HOURLY
    table = _rollup_table(spark, store, "service-overview-hourly", rollup)
    table.fill(spans, first, last)
    whole, rest = split_range(first, last, set(table.stored_hours()))
    parts = table.rows(spans, whole).unionByName(rollup.partial_rows(spans.where(within("Timestamp", rest))))
    total = rollup.merge(parts, ["OrgId", "ServiceName", "DeploymentEnv"])
    return total.select(
        "OrgId", "ServiceName", "DeploymentEnv", "SpanCount", "EstimatedSpanCount", "ErrorCount",
        (F.col("EstimatedErrorCount") / F.col("EstimatedSpanCount")).alias("ErrorRate"),
        (F.col("DurationSumMs") / F.col("SpanCount")).alias("AvgMs"),
        (S.hist_quantile(0.95) / 1e6).alias("P95Ms"),
    )
