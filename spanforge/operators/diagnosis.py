"""A first look at every service: how it does, what fails, and its newest traces and logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions.ranking import top_k_per_group
from ..sources.tables import tables
from .errors import exception_type, is_error_event
from .services import service_apdex_timeseries
from .traces import QUANTILE_ACCURACY, trace_aggregates

SERVICE = ["OrgId", "ServiceName"]


def listed(rows: DataFrame, order: list[Column], count: int, fields: list[str], name: str) -> DataFrame:
    """The first ``count`` rows of each service in ``order``, as one list of structs."""
    first = top_k_per_group(rows, SERVICE, order, count, "place")
    lists = first.groupBy(*SERVICE).agg(F.array_sort(F.collect_list(F.struct("place", F.struct(*fields).alias("row")))).alias("rows"))
    return lists.select(*SERVICE, F.transform("rows", lambda r: r["row"]).alias(name))


def frequent_errors(spans: DataFrame, count: int) -> DataFrame:
    errors = spans.where(is_error_event()).groupBy(*SERVICE, exception_type().alias("Name")).agg(F.count(F.lit(1)).alias("Count"))
    return listed(errors, [F.desc("Count"), F.asc("Name")], count, ["Name", "Count"], "TopErrors")


def newest_traces(spans: DataFrame, count: int) -> DataFrame:
    """The newest traces that each service took part in. Repeated spans change none of their fields."""
    traces = trace_aggregates(spans).select("OrgId", F.explode("Services").alias("ServiceName"), "StartTime", "TraceId", "RootSpanName", "DurationMs", "HasError")
    return listed(traces, [F.desc("StartTime"), F.asc("TraceId")], count, ["TraceId", "RootSpanName", "DurationMs", "HasError"], "RecentTraces")


def newest_service_logs(logs: DataFrame, count: int) -> DataFrame:
    """The newest logs of each service, repeated rows once.

    Times are chosen first: the ``count`` newest different times of a service
    hold at least as many different logs. Texts and attributes are compared only
    for logs from the oldest of these times on.
    """
    timed = logs.withColumn("Time", C.log_time())
    newest = top_k_per_group(timed.select(*SERVICE, "Time").distinct(), SERVICE, [F.desc("Time")], count)
    since = newest.groupBy(*SERVICE).agg(F.min("Time").alias("since"))
    near = timed.join(since, SERVICE).where("Time >= since").drop("since")
    maps = [f.name for f in near.schema if f.dataType.typeName() == "map"]
    different = near.withColumns({m: F.to_json(F.array_sort(F.map_entries(m))) for m in maps}).distinct()
    return listed(different, [F.desc("Time"), F.asc("SeverityText"), F.asc("Body")], count, ["Time", "SeverityText", "Body"], "RecentLogs")


def service_diagnosis(
    spark: SparkSession, source, errors: int = 10, traces: int = 5, logs: int = 15, apdex_ms: float = 500.0, apdex_seconds: int = 300
) -> DataFrame:
    """One row per service with requests: health, most frequent errors, newest traces and newest logs."""
    data = tables(spark, source)
    entries = data.spans.where(C.is_entry_span()).select(*SERVICE, "Duration", C.sample_rate().alias("w"), C.is_error().alias("err"))
    health = entries.groupBy(*SERVICE).agg(
        F.sum("w").alias("EstimatedCount"),
        (F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("ErrorRate"),
        (F.percentile_approx("Duration", 0.95, QUANTILE_ACCURACY) / 1e6).alias("P95Ms"),
    )
    apdex = service_apdex_timeseries(spark, data, apdex_ms, apdex_seconds).groupBy(*SERVICE).agg(F.avg("Apdex").alias("Apdex"))
    out = health.join(apdex, SERVICE)
    for lists in (frequent_errors(data.spans, errors), newest_traces(data.spans, traces), newest_service_logs(data.logs, logs)):
        name = lists.columns[-1]
        out = out.join(lists, SERVICE, "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return out
