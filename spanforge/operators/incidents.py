"""What surrounds an error: its traces and logs, where it began, and whom it hit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import columns as C
from ..functions.grouped import per_group
from ..sources.tables import tables
from .errors import exception_type, is_error_event
from .logs import unique_logs
from .sessions import newest_sessions
from .traces import dedupe_spans, spans_of, trace_aggregates

TRACE = ["OrgId", "TraceId"]
#: Logs up to this far from the start of a trace are shown with it.
AROUND_US = 3_600_000_000


def error_message() -> Column:
    """The message of the first exception of a span, or its status message if nothing was thrown."""
    first = F.nullif(F.array_position("EventsName", "exception"), F.lit(0)).cast("int")
    thrown = F.coalesce(F.try_element_at("EventsAttributes", first).getItem("exception.message"), F.lit(""))
    return F.when(first.isNotNull(), thrown).otherwise(F.col("StatusMessage"))


def failed_traces(spans: DataFrame) -> DataFrame:
    """One row per trace with an error event: its start, length, size, root and first message."""
    first = spans.where(is_error_event() & (F.col("TraceId") != "")).groupBy(*TRACE).agg(
        F.min_by(error_message(), F.struct("Timestamp", "SpanId")).alias("ErrorMessage")
    )
    whole = trace_aggregates(dedupe_spans(spans.join(first.select(*TRACE), TRACE, "left_semi")))
    return whole.join(first, TRACE).select(*TRACE, "StartTime", "DurationMs", "SpanCount", "RootSpanName", "ErrorMessage")


def error_trace_context(spark: SparkSession, source) -> DataFrame:
    """Every trace with an error and the logs written within an hour of its start.

    Traces and logs meet by trace and hour: a trace looks into three hours, so
    the logs of a trace that runs for days are left out before they are compared.
    A trace without logs keeps one row.
    """
    data = tables(spark, source)
    traces = failed_traces(data.spans)
    cell = lambda micros: F.floor(micros / F.lit(AROUND_US))
    start = F.unix_micros("StartTime")
    wanted = traces.select(*TRACE, start.alias("start"), F.explode(F.array(*[cell(start) + d for d in (-1, 0, 1)])).alias("cell"))
    logs = data.logs.where(F.col("TraceId") != "").withColumn("LogTime", C.log_time()).withColumn("cell", cell(F.unix_micros("LogTime")))
    near = logs.join(wanted, [*TRACE, "cell"]).where(F.abs(F.unix_micros("LogTime") - F.col("start")) <= AROUND_US)
    return traces.join(unique_logs(near).select(*TRACE, "LogTime", "SeverityText", "Body"), TRACE, "left")


def error_user_impact(spark: SparkSession, source) -> DataFrame:
    """Browser sessions, visitors and users whose traces ran into each error type.

    Where no session lists any trace of an error, nobody knows whom it hit, and
    the counts of people are null.
    """
    data = tables(spark, source)
    error = ["OrgId", "ServiceName", "ErrorType"]
    events = data.spans.where(is_error_event()).groupBy(*error[:2], exception_type().alias("ErrorType"), "TraceId").agg(F.count(F.lit(1)).alias("n"))
    sessions = newest_sessions(data.session_rows).select("OrgId", "SessionId", "VisitorId", "UserId", "TraceIds")
    listed = sessions.select("OrgId", "SessionId", "VisitorId", "UserId", F.explode(F.array_distinct("TraceIds")).alias("TraceId")).where("TraceId <> ''")
    linked = events.join(listed, TRACE)
    hit = linked.groupBy(*error).agg(
        F.count_distinct("TraceId").alias("LinkedTraces"),
        F.count_distinct("SessionId").alias("Sessions"),
        F.count_distinct(F.nullif("VisitorId", F.lit(""))).alias("Visitors"),
        F.count_distinct(F.nullif("UserId", F.lit(""))).alias("Users"),
    )
    total = events.groupBy(*error).agg(F.sum("n").alias("Events"), F.count_if(F.col("TraceId") != "").alias("Traces"))
    every = sessions.groupBy("OrgId").agg(F.count(F.lit(1)).alias("every"))
    return total.join(hit, error, "left").join(every, "OrgId", "left").select(
        *error, "Events", "Traces", F.coalesce("LinkedTraces", F.lit(0)).alias("LinkedTraces"), "Sessions", "Visitors", "Users",
        (F.col("Sessions") / F.col("every")).alias("SessionShare"),
    )


def first_rows(spans: DataFrame, *order: str) -> DataFrame:
    """One row per span id of a trace: the earliest, of equal ones the longest, then by ``order``. Spans without trace are left out."""
    turn = Window.partitionBy(*TRACE, "SpanId").orderBy("Timestamp", F.desc("Duration"), *order)
    return spans.where("TraceId <> ''").withColumn("__turn", F.row_number().over(turn)).where("__turn = 1").drop("__turn")


def failure_paths(spans: dict[str, np.ndarray]) -> list[tuple]:
    """The failed spans of one trace where an error began, each with the last failed span it went up to."""
    above = dict(zip(spans["SpanId"], spans["ParentSpanId"]))
    service = dict(zip(spans["SpanId"], spans["ServiceName"]))
    named = {p for s, p in above.items() if p != s}
    out = []
    # Paths join on their way up. The rest of a path is looked up, unless it runs into a circle.
    known: dict[str, tuple[str, int]] = {}
    for org, trace, origin, name, time in zip(*(spans[c] for c in (*TRACE, "SpanId", "SpanName", "Timestamp"))):
        if origin in named:
            continue
        path, seen, at = [origin], {origin}, origin
        while at not in known and above[at] in above and above[at] not in seen:
            at = above[at]
            path.append(at)
            seen.add(at)
        top, more = known.get(at, (at, 0))
        circle = at not in known and above[at] in seen
        out.append((org, trace, service[origin], name, service[top], len(path) - 1 + more, time))
        if not circle:
            known.update((span, (top, len(path) - 1 - i + more)) for i, span in enumerate(path))
    return out


def error_origins(spark: SparkSession, source) -> DataFrame:
    """Where failures began, by operation, and the service in which each surfaced.

    An error begins at a failed span that no other failed span has as its parent,
    and surfaces at the last failed span on the way up from there.
    """
    columns = [*TRACE, "SpanId", "ParentSpanId", "ServiceName", "SpanName", "StatusCode", "Timestamp", "Duration"]
    spans = first_rows(spans_of(spark, source).select(*columns), "ParentSpanId", "ServiceName", "SpanName", "StatusCode")
    failed = spans.where(C.is_error()).select(*columns[:6], F.unix_micros("Timestamp").alias("Timestamp"))
    schema = "OrgId string, TraceId string, ServiceName string, SpanName string, SurfaceService string, Steps int, Timestamp long"
    found = per_group(failed, TRACE, failure_paths, schema, plain=True)
    return found.groupBy("OrgId", F.col("ServiceName").alias("OriginService"), F.col("SpanName").alias("OriginSpanName"), "SurfaceService").agg(
        F.count(F.lit(1)).alias("Errors"),
        F.count_distinct("TraceId").alias("Traces"),
        F.max("Steps").alias("MaxSteps"),
        F.timestamp_micros(F.min("Timestamp")).alias("FirstSeen"),
        F.timestamp_micros(F.max("Timestamp")).alias("LastSeen"),
    )


def critical_path(rows: dict[str, np.ndarray]) -> list[tuple]:
    """The spans of one trace that its length depends on, with the time that each adds itself.

    From the end of a span backwards, the child that ends last is what it waited
    for; before that child began, it waited for the one that had ended last then.
    The first span of each operation is marked, so marks count traces.
    """
    spans = {s: (a, a + d) for s, a, d in zip(rows["SpanId"], rows["StartUs"].tolist(), rows["DurationUs"].tolist())}
    children: dict[str, list[str]] = {}
    tops = []
    for span, parent in zip(rows["SpanId"], rows["ParentSpanId"]):
        if parent in ("", span):
            tops.append(span)
        else:
            children.setdefault(parent, []).append(span)
    own: dict[str, int] = {}
    waiting = [(top, *spans[top]) for top in tops]
    while waiting:
        span, start, end = waiting.pop()
        clipped = [(min(spans[c][1], end), max(spans[c][0], start), c) for c in children.get(span, ())]
        clipped = sorted((c for c in clipped if c[0] > c[1]), key=lambda c: (-c[0], c[1], c[2]))
        limit, own[span] = end, end - start
        for finish, begin, child in clipped:
            if finish <= limit:
                waiting.append((child, begin, finish))
                own[span] -= finish - begin
                limit = begin
    out, met = [], set()
    for org, span, *operation in zip(*(rows[c] for c in ("OrgId", "SpanId", "ServiceName", "SpanName"))):
        if span in own:
            out.append((org, *operation, own[span], tuple(operation) not in met))
            met.add(tuple(operation))
    return out


def critical_path_operations(spark: SparkSession, source) -> DataFrame:
    """Time that each operation spends on the critical path of its traces.

    Every span is needed beside the rest of its trace, so spans are dealt out by
    trace before repeated ones are dropped. They move once for both steps. After
    that only sums for each operation move, as a trace is never split.
    """
    columns = [*TRACE, "SpanId", "ParentSpanId", "ServiceName", "SpanName"]
    dealt = spans_of(spark, source).select(*columns, "Timestamp", "Duration").repartition(*TRACE)
    spans = first_rows(dealt, "ParentSpanId", "ServiceName", "SpanName")
    rows = spans.select(*columns, F.unix_micros("Timestamp").alias("StartUs"), F.expr("Duration div 1000").alias("DurationUs"))
    found = per_group(rows, TRACE, critical_path, "OrgId string, ServiceName string, SpanName string, PathUs long, IsFirst boolean", plain=True)
    return found.groupBy("OrgId", "ServiceName", "SpanName").agg(F.sum("PathUs").alias("PathUs"), F.count_if("IsFirst").alias("Traces"))
