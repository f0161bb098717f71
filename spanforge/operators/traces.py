"""Span queries: weights, projections, chart series, breakdowns, trace lists and audits.

Each public function takes ``(spark, source, **params)``; ``source`` is a data
folder or a :class:`~spanforge.sources.tables.Tables`. Spans are counted with
their sampling weight ``w`` wherever a count estimates real traffic; raw row
counts are reported next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions.ranking import keep_keys, smallest_values, top_k_global, top_k_per_group, with_scalars
from ..sources.tables import tables

QUANTILE_ACCURACY = 10000

SPAN_IDENTITY = ["OrgId", "TraceId", "SpanId", "ParentSpanId", "Timestamp", "Duration", "SpanName", "ServiceName", "SpanKind", "StatusCode"]


def spans_of(spark: SparkSession, source) -> DataFrame:
    return tables(spark, source).spans


def dedupe_spans(spans: DataFrame) -> DataFrame:
    """Drop exact repeated rows (at-least-once delivery); maps cannot be hashed,
    so the identity is the scalar columns that tell spans apart."""
    return spans.dropDuplicates(SPAN_IDENTITY)


def with_weight(spans: DataFrame, name: str = "w") -> DataFrame:
    return spans.withColumn(name, C.sample_rate())


def unweighted_quantiles(col, qs=(0.5, 0.95, 0.99)):
    return F.percentile_approx(col, list(qs), QUANTILE_ACCURACY)


def span_sample_weights(spark: SparkSession, source) -> DataFrame:
    """Every stored span row with its sampling weight (repeated rows stay)."""
    spans = spans_of(spark, source)
    return spans.select("OrgId", "TraceId", "SpanId", "Timestamp", C.sample_rate().alias("SampleRate"))


def entry_span_projection(spans: DataFrame) -> DataFrame:
    """Entry spans with environment, namespace and commit pulled out of resource attributes."""
    return spans.filter(C.is_entry_span()).select(
        "OrgId",
        "Timestamp",
        "TraceId",
        "SpanId",
        "ServiceName",
        "SpanName",
        "SpanKind",
        C.deployment_env().alias("DeploymentEnv"),
        C.attr("ResourceAttributes", "service.namespace").alias("ServiceNamespace"),
        C.attr("ResourceAttributes", "deployment.commit_sha").alias("CommitSha"),
        F.when(F.col("ParentSpanId") == "", 1).otherwise(0).alias("IsRoot"),
        F.when(C.is_error(), 1).otherwise(0).alias("HasError"),
        C.sample_rate().alias("SampleRate"),
        C.duration_ms().alias("DurationMs"),
    )


def service_overview_spans(spark: SparkSession, source) -> DataFrame:
    """The entry-span projection every service-level query reads."""
    return entry_span_projection(spans_of(spark, source))


def trace_root_list(spark: SparkSession, source) -> DataFrame:
    """True root spans as trace list rows with display name and HTTP fields."""
    spans = spans_of(spark, source).filter(F.col("ParentSpanId") == "")
    rows = spans.select(
        "OrgId",
        "Timestamp",
        "TraceId",
        "ServiceName",
        "SpanName",
        C.display_name().alias("DisplayName"),
        C.http_method().alias("HttpMethod"),
        C.attr("SpanAttributes", "http.route").alias("HttpRoute"),
        C.http_status().alias("StatusCodeHttp"),
        "StatusCode",
        C.deployment_env().alias("DeploymentEnv"),
        C.duration_ms().alias("DurationMs"),
    )
    http_code = F.expr("try_cast(StatusCodeHttp AS INT)")
    return rows.select(
        "OrgId",
        "Timestamp",
        "TraceId",
        "ServiceName",
        "SpanName",
        "DisplayName",
        "HttpMethod",
        "HttpRoute",
        "StatusCodeHttp",
        F.when((F.col("StatusCode") == "Error") | http_code.between(500, 599), 1).otherwise(0).alias("HasError"),
        "DeploymentEnv",
        "DurationMs",
    )


_GROUP_DIMENSIONS = {
    "service": "ServiceName",
    "span_name": "SpanName",
    "status": "StatusCode",
}


def traces_timeseries(
    spark: SparkSession,
    source,
    bucket_seconds: int = 3600,
    group_by: str = "service",
    series_limit: int = 10,
) -> DataFrame:
    """Span chart series per bucket and group, keeping the heaviest groups."""
    spans = spans_of(spark, source)
    if group_by == "none":
        group = F.lit("all")
    else:
        raw = F.col(_GROUP_DIMENSIONS[group_by])
        group = F.when(raw == "", F.lit("all")).otherwise(raw)
    rows = spans.select(
        C.floor_seconds("Timestamp", bucket_seconds).alias("Bucket"),
        group.alias("GroupName"),
        C.sample_rate().alias("w"),
        C.is_error().alias("err"),
        "Duration",
    )
    agg = rows.groupBy("Bucket", "GroupName").agg(
        F.sum("w").alias("Count"),
        F.count(F.lit(1)).alias("SpanCount"),
        F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)).alias("ErrW"),
        F.avg("Duration").alias("AvgNs"),
        unweighted_quantiles("Duration").alias("q"),
    )
    top = top_k_global(
        agg.groupBy("GroupName").agg(F.max("Count").alias("peak")),
        [F.col("peak").desc(), F.col("GroupName").asc()],
        series_limit,
    )
    kept = keep_keys(agg, top, ["GroupName"])
    return kept.select(
        "Bucket",
        "GroupName",
        "Count",
        "SpanCount",
        C.safe_div(F.col("ErrW"), F.col("Count"), F.lit(0.0)).alias("ErrorRate"),
        (F.col("AvgNs") / 1e6).alias("AvgMs"),
        (F.col("q")[0] / 1e6).alias("P50Ms"),
        (F.col("q")[1] / 1e6).alias("P95Ms"),
        (F.col("q")[2] / 1e6).alias("P99Ms"),
    )


def _breakdown_value(dimension: str):
    if dimension.startswith("attr:"):
        return C.attr("SpanAttributes", dimension[5:]), True
    if dimension == "http_method":
        return C.http_method(), False
    return F.col(_GROUP_DIMENSIONS[dimension]), False


def traces_breakdown(spark: SparkSession, source, dimension: str = "service", limit: int = 10) -> DataFrame:
    """Top-k values of one span dimension or attribute by weighted count."""
    spans = spans_of(spark, source)
    value, drop_empty = _breakdown_value(dimension)
    rows = spans.select(value.alias("Value"), C.sample_rate().alias("w"), C.is_error().alias("err"), "Duration")
    if drop_empty:
        rows = rows.filter(F.col("Value") != "")
    agg = rows.groupBy("Value").agg(
        F.sum("w").alias("Count"),
        F.count(F.lit(1)).alias("SpanCount"),
        F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)).alias("ErrorCount"),
        (F.avg("Duration") / 1e6).alias("AvgMs"),
        (F.percentile_approx("Duration", 0.95, QUANTILE_ACCURACY) / 1e6).alias("P95Ms"),
    )
    return top_k_global(agg, [F.col("Count").desc(), F.col("Value").asc()], limit)


def _root_order():
    """Ordering that puts the earliest true root first, then the earliest span."""
    return F.struct((F.col("ParentSpanId") != "").alias("notRoot"), "Timestamp", "SpanId", "ServiceName", "SpanName")


def trace_aggregates(spans: DataFrame) -> DataFrame:
    """One row per (OrgId, TraceId) with counts, wall-clock bounds and root fields.

    Repeated rows change none of the aggregates. Spark knows that of ``min``, but
    not of ``min_by``, and so leaves out a ``dedupe_spans`` right before.
    """
    end_ts = F.timestamp_micros(F.unix_micros("Timestamp") + F.floor(F.col("Duration") / 1000).cast("long"))
    agg = spans.groupBy("OrgId", "TraceId").agg(
        F.count_distinct("SpanId").alias("SpanCount"),
        F.array_sort(F.collect_set("ServiceName")).alias("svc"),
        F.min("Timestamp").alias("StartTime"),
        F.max(end_ts).alias("EndTime"),
        F.min(_root_order()).alias("root"),
        F.max(F.col("ParentSpanId") == "").alias("HasRoot"),
        F.max(C.is_error()).alias("HasError"),
    )
    return agg.select(
        "OrgId",
        "TraceId",
        "SpanCount",
        F.array_union(F.array(F.col("root.ServiceName")), F.col("svc")).alias("Services"),
        "StartTime",
        "EndTime",
        ((F.unix_micros("EndTime") - F.unix_micros("StartTime")) / 1000.0).alias("DurationMs"),
        F.col("root.ServiceName").alias("RootService"),
        F.col("root.SpanName").alias("RootSpanName"),
        "HasRoot",
        "HasError",
    )


def trace_list(spark: SparkSession, source, limit: int | None = None) -> DataFrame:
    """One row per trace, newest first when a limit is given."""
    spans = dedupe_spans(spans_of(spark, source))
    traces = trace_aggregates(spans)
    return top_k_global(traces, [F.col("StartTime").desc(), F.col("TraceId").asc()], limit)


def span_filter(
    service: str | None = None,
    name_contains: str | None = None,
    status: str | None = None,
    min_duration_ms: float | None = None,
    attribute: tuple[str, str] | None = None,
):
    """Conjunction of the given span filter parts (missing parts are skipped)."""
    parts = []
    if service is not None:
        parts.append(F.col("ServiceName") == service)
    if name_contains is not None:
        parts.append(F.lower(F.col("SpanName")).contains(name_contains.lower()))
    if status is not None:
        parts.append(F.col("StatusCode") == status)
    if min_duration_ms is not None:
        parts.append(C.duration_ms() >= F.lit(float(min_duration_ms)))
    if attribute is not None:
        parts.append(C.attr("SpanAttributes", attribute[0]) == attribute[1])
    return C.all_of(parts)


def trace_summaries(
    spark: SparkSession,
    source,
    service: str | None = None,
    name_contains: str | None = None,
    status: str | None = "Error",
    min_duration_ms: float | None = None,
    attribute: tuple[str, str] | None = None,
) -> DataFrame:
    """Root summaries of traces that contain at least one matching span."""
    spans = dedupe_spans(spans_of(spark, source))
    pred = span_filter(service, name_contains, status, min_duration_ms, attribute)
    matches = spans.filter(pred).groupBy("OrgId", "TraceId").agg(F.count_distinct("SpanId").alias("MatchCount"))
    candidate = spans.join(matches.select("OrgId", "TraceId"), ["OrgId", "TraceId"], "left_semi")
    traces = trace_aggregates(candidate)
    return traces.join(matches, ["OrgId", "TraceId"]).select(
        "OrgId", "TraceId", "MatchCount", "RootService", "RootSpanName", "StartTime", "DurationMs", "SpanCount"
    )


def traces_duration_stats(spark: SparkSession, source) -> DataFrame:
    """Min, max, median and p95 of entry-span durations per tenant and service."""
    spans = spans_of(spark, source).filter(C.is_entry_span())
    agg = spans.groupBy("OrgId", "ServiceName").agg(
        F.count(F.lit(1)).alias("SpanCount"),
        (F.min("Duration") / 1e6).alias("MinMs"),
        (F.max("Duration") / 1e6).alias("MaxMs"),
        F.percentile_approx("Duration", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "OrgId", "ServiceName", "SpanCount", "MinMs", "MaxMs", (F.col("q")[0] / 1e6).alias("P50Ms"), (F.col("q")[1] / 1e6).alias("P95Ms")
    )


def traces_facets(spark: SparkSession, source, limit: int = 500) -> DataFrame:
    """Facet counts of entry spans over seven dimensions."""
    spans = spans_of(spark, source).filter(C.is_entry_span())
    facets = F.array(
        F.struct(F.lit("service").alias("f"), F.col("ServiceName").alias("v")),
        F.struct(F.lit("span_name").alias("f"), F.col("SpanName").alias("v")),
        F.struct(F.lit("status").alias("f"), F.col("StatusCode").alias("v")),
        F.struct(F.lit("environment").alias("f"), C.deployment_env().alias("v")),
        F.struct(F.lit("namespace").alias("f"), C.attr("ResourceAttributes", "service.namespace").alias("v")),
        F.struct(F.lit("http_method").alias("f"), C.http_method().alias("v")),
        F.struct(F.lit("http_status").alias("f"), C.http_status().alias("v")),
    )
    rows = spans.select("OrgId", F.explode(facets).alias("x")).select("OrgId", F.col("x.f").alias("FacetType"), F.col("x.v").alias("Value"))
    agg = rows.filter(F.col("Value") != "").groupBy("OrgId", "FacetType", "Value").agg(F.count(F.lit(1)).alias("Count"))
    return top_k_per_group(agg, ["OrgId", "FacetType"], [F.col("Count").desc(), F.col("Value").asc()], limit)


_OPERATION_METRICS = {
    "count": "Count",
    "error_count": "ErrorCount",
    "error_rate": "ErrorRate",
    "avg": "AvgMs",
    "p50": "P50Ms",
    "p95": "P95Ms",
    "p99": "P99Ms",
}


def top_operations(spark: SparkSession, source, metric: str = "count", limit: int = 10) -> DataFrame:
    """Per service, the operations ranked by the chosen metric."""
    spans = spans_of(spark, source).filter(C.is_entry_span())
    rows = spans.select("OrgId", "ServiceName", "SpanName", C.sample_rate().alias("w"), C.is_error().alias("err"), "Duration")
    agg = rows.groupBy("OrgId", "ServiceName", "SpanName").agg(
        F.sum("w").alias("Count"),
        F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)).alias("ErrorCount"),
        (F.avg("Duration") / 1e6).alias("AvgMs"),
        unweighted_quantiles("Duration").alias("q"),
    )
    agg = agg.select(
        "OrgId",
        "ServiceName",
        "SpanName",
        "Count",
        "ErrorCount",
        C.safe_div(F.col("ErrorCount"), F.col("Count"), F.lit(0.0)).alias("ErrorRate"),
        "AvgMs",
        (F.col("q")[0] / 1e6).alias("P50Ms"),
        (F.col("q")[1] / 1e6).alias("P95Ms"),
        (F.col("q")[2] / 1e6).alias("P99Ms"),
    )
    by = _OPERATION_METRICS[metric]
    return top_k_per_group(agg, ["OrgId", "ServiceName"], [F.col(by).desc(), F.col("SpanName").asc()], limit)


def slow_traces(spark: SparkSession, source, limit: int = 20) -> DataFrame:
    """The slowest root spans per service and environment."""
    roots = dedupe_spans(spans_of(spark, source).filter(F.col("ParentSpanId") == ""))
    rows = roots.select(
        "OrgId",
        "ServiceName",
        C.deployment_env().alias("DeploymentEnv"),
        "TraceId",
        "SpanName",
        "Timestamp",
        "Duration",
        "StatusCode",
    )
    ranked = top_k_per_group(
        rows,
        ["OrgId", "ServiceName", "DeploymentEnv"],
        [F.col("Duration").desc(), F.col("Timestamp").desc(), F.col("TraceId").asc()],
        limit,
        rank_col="Rank",
    )
    return ranked.select(
        "OrgId", "ServiceName", "DeploymentEnv", "Rank", "TraceId", "SpanName", "Timestamp", C.duration_ms().alias("DurationMs"), "StatusCode"
    )


def covered_seconds(spans: DataFrame) -> DataFrame:
    """One row: length of the whole covered period of the span table, in seconds."""
    return spans.agg(((F.unix_micros(F.max("Timestamp")) - F.unix_micros(F.min("Timestamp"))) / 1e6).alias("Seconds"))


def sampling_summary(spark: SparkSession, source) -> DataFrame:
    """Per service: traced and estimated rates, mean weight, whether sampling is used."""
    spans = spans_of(spark, source)
    period = covered_seconds(spans)
    rows = spans.filter(C.is_entry_span()).select("OrgId", "ServiceName", C.sample_rate().alias("w"))
    agg = rows.groupBy("OrgId", "ServiceName").agg(
        F.count(F.lit(1)).alias("SpanCount"),
        F.sum("w").alias("EstimatedCount"),
        F.max(F.col("w") > 1).alias("HasSampling"),
    )
    joined = with_scalars(agg, period)
    return joined.select(
        "OrgId",
        "ServiceName",
        "SpanCount",
        "EstimatedCount",
        C.safe_div(F.col("SpanCount").cast("double"), F.col("Seconds")).alias("TracedPerSecond"),
        C.safe_div(F.col("EstimatedCount"), F.col("Seconds")).alias("EstimatedPerSecond"),
        (F.col("EstimatedCount") / F.col("SpanCount")).alias("MeanWeight"),
        "HasSampling",
    )


def orphan_spans(spark: SparkSession, source) -> DataFrame:
    """Per service, entry spans whose parent is missing from the data."""
    spans = dedupe_spans(spans_of(spark, source))
    children = spans.filter(
        F.col("SpanKind").isin(*C.ENTRY_KINDS) & (F.col("ParentSpanId") != "") & (F.col("ParentSpanId") != F.col("SpanId"))
    ).select("OrgId", "TraceId", "ServiceName", "ParentSpanId", C.sample_rate().alias("w"))
    known = spans.select("OrgId", "TraceId", F.col("SpanId").alias("ParentSpanId")).distinct().withColumn("found", F.lit(True))
    flagged = children.join(known, ["OrgId", "TraceId", "ParentSpanId"], "left").withColumn("orphan", F.col("found").isNull())
    agg = flagged.groupBy("OrgId", "ServiceName").agg(
        F.count(F.lit(1)).alias("ChildSpans"),
        F.count_if(F.col("orphan")).alias("Orphans"),
        F.count_if(F.col("orphan") & (F.col("w") > 1)).alias("SampledOrphans"),
    ).filter(F.col("Orphans") > 0)
    samples = smallest_values(flagged.filter(F.col("orphan")), ["OrgId", "ServiceName"], "TraceId", 3, "SampleTraceIds")
    return agg.join(samples, ["OrgId", "ServiceName"], "left").select(
        "OrgId",
        "ServiceName",
        "ChildSpans",
        "Orphans",
        "SampledOrphans",
        (F.col("Orphans") / F.col("ChildSpans")).alias("OrphanRate"),
        "SampleTraceIds",
    )


def rootless_traces(spark: SparkSession, source) -> DataFrame:
    """Traces without a root span, per first-seen service."""
    spans = spans_of(spark, source)
    per_trace = spans.groupBy("OrgId", "TraceId").agg(
        F.max(F.col("ParentSpanId") == "").alias("has_root"),
        F.min_by("ServiceName", F.struct("Timestamp", "SpanId")).alias("FirstService"),
    )
    agg = per_trace.groupBy("OrgId", "FirstService").agg(
        F.count_if(~F.col("has_root")).alias("Traces"),
        F.count(F.lit(1)).alias("TotalTraces"),
    ).filter(F.col("Traces") > 0)
    samples = smallest_values(per_trace.filter(~F.col("has_root")), ["OrgId", "FirstService"], "TraceId", 3, "SampleTraceIds")
    return agg.join(samples, ["OrgId", "FirstService"], "left").select(
        "OrgId", "FirstService", "Traces", "TotalTraces", (F.col("Traces") / F.col("TotalTraces")).alias("RootlessRate"), "SampleTraceIds"
    )
