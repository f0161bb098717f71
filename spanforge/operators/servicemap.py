"""Service map: call edges from parent-child span pairs, address resolution,
external targets, database shapes and the Kubernetes workloads behind services.

A call edge is a client/producer span whose direct child is a server/consumer
span of another service. The pair comes from one equi-join of spans with
spans on ``(OrgId, TraceId, child.ParentSpanId = parent.SpanId)``; both sides
are hash-partitioned by trace, so no tenant or service skew reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions import sketch as S
from ..functions.ranking import top_k_per_group
from ..sources.tables import tables
from .rollups import db_client_rows
from .traces import spans_of

SPAN_KEY = ["OrgId", "TraceId", "SpanId"]


def call_pairs(spans: DataFrame, called: Column | None = None) -> DataFrame:
    """Parent (client/producer) and child (server/consumer) pairs across services.

    Repeated span rows count once (identity OrgId, TraceId, SpanId). ``called``
    is a filter on the children, such as their time.
    """
    parents = spans.filter(F.col("SpanKind").isin(*C.PARENT_KINDS)).select(
        "OrgId",
        "TraceId",
        F.col("SpanId").alias("pid"),
        F.col("ServiceName").alias("SourceService"),
        C.attr("SpanAttributes", "server.address").alias("ParentServerAddress"),
    )
    children = spans.filter(F.col("SpanKind").isin(*C.ENTRY_KINDS) & (called if called is not None else F.lit(True))).select(
        "OrgId",
        "TraceId",
        "SpanId",
        F.col("ParentSpanId").alias("pid"),
        F.col("ServiceName").alias("TargetService"),
        "Timestamp",
        "Duration",
        "StatusCode",
        C.deployment_env().alias("DeploymentEnv"),
        C.sample_rate().alias("w"),
    )
    pairs = parents.dropDuplicates(["OrgId", "TraceId", "pid"]).join(children.dropDuplicates(SPAN_KEY).drop("SpanId"), ["OrgId", "TraceId", "pid"])
    return pairs.filter(F.col("SourceService") != F.col("TargetService"))


EDGE_KEYS = ["OrgId", "Hour", "SourceService", "TargetService", "DeploymentEnv"]


def edges_hourly_from_pairs(pairs: DataFrame) -> DataFrame:
    rows = pairs.withColumn("Hour", C.hour_of("Timestamp"))
    return rows.groupBy(*EDGE_KEYS).agg(
        F.count(F.lit(1)).alias("CallCount"),
        F.count_if(F.col("StatusCode") == "Error").alias("ErrorCount"),
        F.sum(F.col("Duration") / 1e6).alias("DurationSumMs"),
        F.max(F.col("Duration") / 1e6).alias("MaxDurationMs"),
        F.count_if(F.col("w") > 1).alias("SampledSpanCount"),
        F.count_if(F.col("w") <= 1).alias("UnsampledSpanCount"),
        F.sum("w").alias("SampleRateSum"),
    )


def service_map_edges_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly service-to-service call edges."""
    return edges_hourly_from_pairs(call_pairs(spans_of(spark, source)))


def resolutions_from_pairs(pairs: DataFrame) -> DataFrame:
    rows = pairs.filter(F.col("ParentServerAddress") != "").withColumn("Hour", C.hour_of("Timestamp"))
    return rows.groupBy(
        "OrgId", "Hour", "SourceService", "ParentServerAddress", F.col("TargetService").alias("ResolvedTargetService"), "DeploymentEnv"
    ).agg(F.count(F.lit(1)).alias("CallCount"))


def service_address_resolutions_hourly(spark: SparkSession, source) -> DataFrame:
    """Which service answers each server address a client calls, per hour."""
    return resolutions_from_pairs(call_pairs(spans_of(spark, source)))


def service_dependencies(spark: SparkSession, source) -> DataFrame:
    """Service map over the whole period, equal to the sum of the hourly edges."""
    hourly = service_map_edges_hourly(spark, source)
    return dependencies_from_hourly(hourly)


def dependencies_from_hourly(hourly: DataFrame) -> DataFrame:
    agg = hourly.groupBy("OrgId", "SourceService", "TargetService", "DeploymentEnv").agg(
        F.sum("CallCount").alias("CallCount"),
        F.sum("SampleRateSum").alias("EstimatedCalls"),
        F.sum("ErrorCount").alias("ErrorCount"),
        F.sum("DurationSumMs").alias("DurationSumMs"),
        F.max("MaxDurationMs").alias("MaxDurationMs"),
    )
    return agg.select(
        "OrgId",
        "SourceService",
        "TargetService",
        "DeploymentEnv",
        "CallCount",
        "EstimatedCalls",
        "ErrorCount",
        (F.col("ErrorCount") / F.col("CallCount")).alias("ErrorRate"),
        (F.col("DurationSumMs") / F.col("CallCount")).alias("AvgDurationMs"),
        "MaxDurationMs",
    )


def _url_host(url):
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.lower(host)


def service_external_edges(spark: SparkSession, source) -> DataFrame:
    """Calls to HTTP hosts, message topics and RPC targets no known service answers."""
    spans = spans_of(spark, source)
    sa = "SpanAttributes"
    callers = spans.filter(F.col("SpanKind").isin(*C.PARENT_KINDS))
    url_host = _url_host(C.attr(sa, "url.full"))
    server = C.attr(sa, "server.address")
    kind = (
        F.when(F.col("SpanKind") == "Producer", "messaging")
        .when(C.attr(sa, "rpc.system") != "", "rpc")
        .otherwise("http")
    )
    target = (
        F.when(F.col("SpanKind") == "Producer", C.attr(sa, "messaging.destination.name"))
        .when(C.attr(sa, "rpc.system") != "", server)
        .otherwise(F.when(url_host != "", url_host).otherwise(server))
    )
    rows = callers.select(
        "OrgId", "TraceId", "SpanId", "ServiceName", kind.alias("TargetKind"), target.alias("Target"),
        C.sample_rate().alias("w"), C.is_error().alias("err"), "Duration",
    ).filter(F.col("Target") != "")
    pairs = call_pairs(spans)
    resolved = pairs.filter(F.col("ParentServerAddress") != "").select("OrgId", F.col("ParentServerAddress").alias("Target")).distinct()
    unique = spans.dropDuplicates(SPAN_KEY)
    parent_service = unique.select("OrgId", "TraceId", "SpanId", F.col("ServiceName").alias("ps"))
    child_links = unique.select("OrgId", "TraceId", F.col("ParentSpanId").alias("SpanId"), F.col("ServiceName").alias("cs"))
    crossing = (
        child_links.join(parent_service, ["OrgId", "TraceId", "SpanId"])
        .filter(F.col("cs") != F.col("ps"))
        .select("OrgId", "TraceId", "SpanId")
        .distinct()
    )
    external = rows.join(resolved, ["OrgId", "Target"], "left_anti").join(crossing, ["OrgId", "TraceId", "SpanId"], "left_anti")
    return external.groupBy("OrgId", "ServiceName", "TargetKind", "Target").agg(
        F.count(F.lit(1)).alias("Calls"),
        F.sum("w").alias("EstimatedCalls"),
        F.count_if(F.col("err")).alias("ErrorCount"),
        (F.avg("Duration") / 1e6).alias("AvgDurationMs"),
    )


def db_top_queries(spark: SparkSession, source, limit: int = 10) -> DataFrame:
    """Top database statement shapes per calling service by estimated calls."""
    rows = db_client_rows(spans_of(spark, source))
    agg = S.histogram_agg(
        rows,
        ["OrgId", "ServiceName", "DbSystem", "QueryKey"],
        F.col("Duration"),
        F.col("w"),
        {
            "EstimatedCalls": (F.sum("w"), "sum"),
            "SpanCount": (F.count(F.lit(1)), "sum"),
            "ErrorCount": (F.count_if(F.col("err")), "sum"),
        },
    )
    agg = agg.select(
        "OrgId", "ServiceName", "DbSystem", "QueryKey", "EstimatedCalls", "SpanCount", "ErrorCount",
        (S.hist_quantile(0.5) / 1e6).alias("P50Ms"),
        (S.hist_quantile(0.95) / 1e6).alias("P95Ms"),
    )
    ranked = top_k_per_group(agg, ["OrgId", "ServiceName"], [F.col("EstimatedCalls").desc(), F.col("QueryKey").asc(), F.col("DbSystem").asc()], limit, "Rank")
    return ranked.select("OrgId", "ServiceName", "Rank", "DbSystem", "QueryKey", "EstimatedCalls", "SpanCount", "ErrorCount", "P50Ms", "P95Ms")


POD_CPU = "k8s.pod.cpu.limit_utilization"
POD_MEMORY = "k8s.pod.memory.limit_utilization"


def service_workloads(spark: SparkSession, source) -> DataFrame:
    """Each service joined to the Kubernetes deployments that run it, with peak use."""
    t = tables(spark, source)
    ra = "ResourceAttributes"
    services = t.spans.select(
        "OrgId", "ServiceName", C.attr(ra, "k8s.deployment.name").alias("Workload"), C.attr(ra, "k8s.namespace.name").alias("Namespace")
    ).distinct()
    points = t.metric_points.filter(F.col("MetricName").isin(POD_CPU, POD_MEMORY) & ~F.isnan("Value")).select(
        "OrgId",
        C.attr(ra, "k8s.deployment.name").alias("Workload"),
        C.attr(ra, "k8s.namespace.name").alias("Namespace"),
        C.attr(ra, "k8s.pod.name").alias("pod"),
        "MetricName",
        "Value",
    ).filter(F.col("Workload") != "")
    usage = points.groupBy("OrgId", "Workload", "Namespace").agg(
        F.count_distinct(F.when(F.col("pod") != "", F.col("pod"))).alias("Pods"),
        F.max(F.when(F.col("MetricName") == POD_CPU, F.col("Value"))).alias("MaxCpu"),
        F.max(F.when(F.col("MetricName") == POD_MEMORY, F.col("Value"))).alias("MaxMemory"),
    )
    with_deployment = services.filter(F.col("Workload") != "").join(usage, ["OrgId", "Workload", "Namespace"], "left")
    without = services.filter(F.col("Workload") == "").select(
        "OrgId", "ServiceName", "Workload", "Namespace",
        F.lit(None).cast("long").alias("Pods"), F.lit(None).cast("double").alias("MaxCpu"), F.lit(None).cast("double").alias("MaxMemory"),
    )
    cols = ["OrgId", "ServiceName", "Workload", "Namespace", "Pods", "MaxCpu", "MaxMemory"]
    return with_deployment.select(*cols).unionByName(without.select(*cols))
