"""Instrumentation audits, AI assistant sessions and usage accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions.ranking import with_scalars
from ..sources.tables import tables
from .traces import dedupe_spans, spans_of


def _ai_session_spans(spans: DataFrame) -> DataFrame:
    """All spans (exact repeats once) of every trace that carries an AI session id,
    tagged with that session key; a trace may belong to several sessions."""
    key = C.attr("SpanAttributes", "ai.session.id")
    session_traces = spans.filter(key != "").select("OrgId", "TraceId", key.alias("SessionKey")).distinct()
    return dedupe_spans(spans).join(session_traces, ["OrgId", "TraceId"])


def ai_session_list(spark: SparkSession, source) -> DataFrame:
    """Per AI assistant session: vendor, traces, spans, errors, services and time span."""
    rows = _ai_session_spans(spans_of(spark, source))
    vendor = C.attr("SpanAttributes", "ai.vendor.id")
    end_ts = F.timestamp_micros(F.unix_micros("Timestamp") + F.floor(F.col("Duration") / 1000).cast("long"))
    agg = rows.groupBy("OrgId", "SessionKey").agg(
        F.min_by(F.when(vendor != "", vendor), F.when(vendor != "", F.struct("Timestamp", "SpanId"))).alias("v"),
        F.count_distinct("TraceId").alias("Traces"),
        F.count(F.lit(1)).alias("Spans"),
        F.count_if(C.is_error()).alias("Errors"),
        F.array_sort(F.collect_set("ServiceName")).alias("Services"),
        F.min("Timestamp").alias("StartTime"),
        F.max(end_ts).alias("EndTime"),
    )
    return agg.select("OrgId", "SessionKey", F.coalesce("v", F.lit("")).alias("Vendor"), "Traces", "Spans", "Errors", "Services", "StartTime", "EndTime")


def ai_session_facets(spark: SparkSession, source) -> DataFrame:
    """Exact number of AI sessions per vendor and per service."""
    spans = spans_of(spark, source)
    sessions = ai_session_list(spark, source)
    by_vendor = sessions.groupBy("OrgId", F.col("Vendor").alias("Value")).agg(F.count(F.lit(1)).alias("Sessions")).withColumn("FacetType", F.lit("vendor"))
    rows = _ai_session_spans(spans)
    by_service = rows.select("OrgId", "SessionKey", F.col("ServiceName").alias("Value")).distinct().groupBy("OrgId", "Value").agg(
        F.count(F.lit(1)).alias("Sessions")
    ).withColumn("FacetType", F.lit("service"))
    cols = ["OrgId", "FacetType", "Value", "Sessions"]
    return by_vendor.select(*cols).unionByName(by_service.select(*cols))


def span_profile_audit(spark: SparkSession, source) -> DataFrame:
    """Per service: kinds seen, spans without environment, distinct names, unusual values."""
    spans = spans_of(spark, source)
    return spans.groupBy("OrgId", "ServiceName").agg(
        F.count(F.lit(1)).alias("Spans"),
        F.array_sort(F.collect_set("SpanKind")).alias("Kinds"),
        F.count_if(C.deployment_env() == "").alias("MissingEnv"),
        F.count_distinct("SpanName").alias("DistinctNames"),
        F.count_if(~F.col("StatusCode").isin(*C.STANDARD_STATUS)).alias("BadStatus"),
        F.count_if(~F.col("SpanKind").isin(*C.STANDARD_KINDS)).alias("BadKind"),
        F.count_if(F.col("SpanKind").isin(*C.ENTRY_KINDS)).alias("EntrySpans"),
    )


# Deprecated attribute keys and the key that replaces them.
RENAMED_KEYS = {
    "http.method": "http.request.method",
    "http.status_code": "http.response.status_code",
    "db.statement": "db.query.text",
    "deployment.environment": "deployment.environment.name",
}


def attribute_naming_advice(spark: SparkSession, source) -> DataFrame:
    """Findings on attribute keys: renames, double emission, camelCase, separator clashes."""
    spans = spans_of(spark, source)
    keys = F.array_union(F.map_keys("SpanAttributes"), F.map_keys("ResourceAttributes"))
    rows = spans.select("OrgId", "ServiceName", keys.alias("keys"))
    inventory = rows.select("OrgId", "ServiceName", F.explode("keys").alias("Key")).groupBy("OrgId", "ServiceName", "Key").agg(
        F.count(F.lit(1)).alias("Rows")
    )
    old_keys = list(RENAMED_KEYS)
    rename_map = F.create_map(*[F.lit(x) for kv in RENAMED_KEYS.items() for x in kv])
    renames = inventory.filter(F.col("Key").isin(*old_keys)).select(
        "OrgId", "ServiceName", F.lit("rename").alias("Finding"), "Key", rename_map[F.col("Key")].alias("Suggestion"), "Rows"
    )
    both = [F.count_if(F.array_contains("keys", old) & F.array_contains("keys", new)).alias(old) for old, new in RENAMED_KEYS.items()]
    pair_counts = rows.groupBy("OrgId", "ServiceName").agg(*both)
    stacked = pair_counts.select(
        "OrgId", "ServiceName",
        F.explode(F.array(*[F.struct(F.lit(old).alias("Key"), F.col(f"`{old}`").alias("n")) for old in old_keys])).alias("x"),
    ).filter(F.col("x.n") > 0).select("OrgId", "ServiceName", F.col("x.Key").alias("Key"))
    doubles = stacked.join(inventory, ["OrgId", "ServiceName", "Key"]).select(
        "OrgId", "ServiceName", F.lit("double_emission").alias("Finding"), "Key", rename_map[F.col("Key")].alias("Suggestion"), "Rows"
    )
    camel = inventory.filter(F.col("Key").rlike("[A-Z]")).select(
        "OrgId", "ServiceName", F.lit("camel_case").alias("Finding"), "Key",
        F.lower(F.regexp_replace("Key", "([a-z0-9])([A-Z])", "$1.$2")).alias("Suggestion"), "Rows",
    )
    norm = inventory.withColumn("norm", F.lower(F.regexp_replace("Key", "_", ".")))
    clash_groups = norm.groupBy("OrgId", "ServiceName", "norm").agg(F.count(F.lit(1)).alias("variants"), F.min("Key").alias("Key")).filter(F.col("variants") > 1)
    clashes = clash_groups.join(inventory, ["OrgId", "ServiceName", "Key"]).select(
        "OrgId", "ServiceName", F.lit("separator_clash").alias("Finding"), "Key", F.col("norm").alias("Suggestion"), "Rows"
    )
    return renames.unionByName(doubles).unionByName(camel).unionByName(clashes)


def daily_volume(spark: SparkSession, source) -> DataFrame:
    """Daily rows per signal and daily sessions per tenant."""
    t = tables(spark, source)
    traces = t.spans.select("OrgId", F.lit("traces").alias("Signal"), C.utc_date("Timestamp").alias("Day"))
    logs = t.logs.select("OrgId", F.lit("logs").alias("Signal"), C.utc_date(C.log_time()).alias("Day"))
    metrics = t.metric_points.select("OrgId", F.lit("metrics").alias("Signal"), C.utc_date("TimeUnix").alias("Day")).unionByName(
        t.histogram_points.select("OrgId", F.lit("metrics").alias("Signal"), C.utc_date("TimeUnix").alias("Day"))
    )
    counted = traces.unionByName(logs).unionByName(metrics).groupBy("OrgId", "Signal", "Day").agg(F.count(F.lit(1)).alias("Count"))
    sessions = t.session_rows.groupBy("OrgId", F.lit("sessions").alias("Signal"), C.utc_date("StartTime").alias("Day")).agg(
        F.count_distinct("SessionId").alias("Count")
    )
    return counted.unionByName(sessions)


_ITEM_SCHEMAS = {
    "traces": "struct<resourceSpans:array<struct<scopeSpans:array<struct<spans:array<string>>>>>>",
    "logs": "struct<resourceLogs:array<struct<scopeLogs:array<struct<logRecords:array<string>>>>>>",
    "metrics": (
        "struct<resourceMetrics:array<struct<scopeMetrics:array<struct<metrics:array<struct<"
        "gauge:struct<dataPoints:array<string>>,sum:struct<dataPoints:array<string>>,histogram:struct<dataPoints:array<string>>,"
        "exponentialHistogram:struct<dataPoints:array<string>>,summary:struct<dataPoints:array<string>>>>>>>>>"
    ),
}


def _sum_sizes(arr, inner):
    return F.aggregate(F.coalesce(arr, F.array()), F.lit(0).cast("long"), lambda acc, x: acc + inner(x))


def payload_items(signal, payload):
    """Number of spans, log records or metric data points in an OTLP/JSON payload."""
    t = F.from_json(payload, _ITEM_SCHEMAS["traces"])
    lg = F.from_json(payload, _ITEM_SCHEMAS["logs"])
    m = F.from_json(payload, _ITEM_SCHEMAS["metrics"])
    spans = _sum_sizes(t["resourceSpans"], lambda r: _sum_sizes(r["scopeSpans"], lambda s: F.coalesce(F.size(s["spans"]), F.lit(0)).cast("long")))
    records = _sum_sizes(lg["resourceLogs"], lambda r: _sum_sizes(r["scopeLogs"], lambda s: F.greatest(F.size(s["logRecords"]), F.lit(0)).cast("long")))

    def points(metric):
        return sum(
            (F.greatest(F.coalesce(F.size(metric[kind]["dataPoints"]), F.lit(0)), F.lit(0)).cast("long") for kind in ("gauge", "sum", "histogram", "exponentialHistogram", "summary")),
            F.lit(0).cast("long"),
        )

    datapoints = _sum_sizes(m["resourceMetrics"], lambda r: _sum_sizes(r["scopeMetrics"], lambda s: _sum_sizes(s["metrics"], points)))
    return F.when(signal == "traces", spans).when(signal == "logs", records).when(signal == "metrics", datapoints).otherwise(F.lit(0).cast("long"))


def first_delivery(exports: DataFrame) -> DataFrame:
    """One row per export id: the first delivery (earliest received_at)."""
    cols = [c for c in exports.columns if c != "export_id"]
    return exports.groupBy("export_id").agg(F.min_by(F.struct(*cols), F.struct("received_at")).alias("r")).select("export_id", "r.*")


def tenant_usage(spark: SparkSession, source) -> DataFrame:
    """Per tenant and signal: exports, items and payload bytes per five minutes."""
    exports = first_delivery(tables(spark, source).otlp_exports)
    valid = F.try_parse_json(F.col("payload")).isNotNull()
    rows = exports.select(
        "OrgId", "signal", C.floor_seconds("received_at", 300).alias("Interval"),
        F.when(valid, payload_items(F.col("signal"), F.col("payload"))).otherwise(F.lit(0)).alias("items"),
        F.octet_length("payload").alias("bytes"), (~valid).alias("bad"),
    )
    return rows.groupBy("OrgId", "signal", "Interval").agg(
        F.count(F.lit(1)).alias("Exports"),
        F.sum("items").cast("long").alias("Items"),
        F.sum("bytes").cast("long").alias("Bytes"),
        F.count_if("bad").alias("BadPayloads"),
    )


def active_tenants(spark: SparkSession, source, since=None) -> DataFrame:
    """Tenants with any span, log or error span since T (default: last span - 24 h)."""
    t = tables(spark, source)
    if since is None:
        cut = t.spans.agg((F.max("Timestamp") - F.expr("INTERVAL 24 HOURS")).alias("T"))
    else:
        cut = spark.range(1).select(F.lit(since).cast("timestamp").alias("T"))
    s = t.spans.select("OrgId", "Timestamp", F.lit(True).alias("is_span"), C.is_error().alias("err"))
    lg = t.logs.select("OrgId", "Timestamp", F.lit(False).alias("is_span"), F.lit(False).alias("err"))
    rows = with_scalars(s.unionByName(lg), cut)
    recent = F.col("Timestamp") >= F.col("T")
    agg = rows.groupBy("OrgId").agg(
        F.max(recent & F.col("is_span")).alias("HasSpans"),
        F.max(recent & ~F.col("is_span")).alias("HasLogs"),
        F.max(recent & F.col("err")).alias("HasErrors"),
        F.max("Timestamp").alias("LastSeen"),
    )
    return agg.filter(F.col("HasSpans") | F.col("HasLogs"))
