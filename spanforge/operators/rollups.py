"""Minute and hour rollups of the raw signals.

Every rollup is a pure function ``raw DataFrame -> partial aggregate rows``
(``*_partials``) plus a ``finalize`` that turns partial rows into the reported
columns. Partials only hold decomposable values (sums, minima, maxima) and the
mergeable quantile state of :mod:`spanforge.functions.sketch`, so partials of
different micro-batches, days or minutes re-aggregate; the stored tables of
:mod:`spanforge.plans.rollup_tables` and the streaming twins keep partials and
merge them at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions import sketch as S
from ..sources.tables import tables
from .traces import spans_of

SUM, MIN, MAX, ANY = "sum", "min", "max", "any"


class Rollup:
    """A rollup: grouping keys, decomposable partials and a quantile state."""

    def __init__(self, keys, prepare, partials, value=None, weight=None, finalize=None):
        self.keys = keys
        self.prepare = prepare
        self.partials = partials
        self.value = value
        self.weight = weight
        self._finalize = finalize

    def partial_rows(self, raw: DataFrame) -> DataFrame:
        rows = self.prepare(raw)
        if self.value is None:
            return rows.groupBy(*self.keys).agg(*[agg.alias(n) for n, (agg, _) in self.partials().items()])
        return S.histogram_agg(rows, self.keys, self.value(), self.weight() if self.weight else None, self.partials())

    def merge(self, partial: DataFrame, keys=None) -> DataFrame:
        keys = keys or self.keys
        merges = {n: m for n, (_, m) in self.partials().items()}
        if self.value is None:
            return partial.groupBy(*keys).agg(*[S._MERGE[m](n).alias(n) for n, m in merges.items()])
        return S.merge_histograms(partial, keys, "hist", merges)

    def finalize(self, partial: DataFrame) -> DataFrame:
        return self._finalize(partial) if self._finalize else partial

    def run(self, raw: DataFrame) -> DataFrame:
        return self.finalize(self.partial_rows(raw))


def _entry_spans(raw: DataFrame, grain: str) -> DataFrame:
    bucket = C.hour_of("Timestamp") if grain == "hour" else C.minute_of("Timestamp")
    return raw.filter(C.is_entry_span()).select(
        "OrgId",
        bucket.alias("Hour" if grain == "hour" else "Minute"),
        "ServiceName",
        C.deployment_env().alias("DeploymentEnv"),
        C.attr("ResourceAttributes", "service.namespace").alias("ServiceNamespace"),
        C.attr("ResourceAttributes", "deployment.commit_sha").alias("CommitSha"),
        "Timestamp",
        "Duration",
        C.sample_rate().alias("w"),
        C.is_error().alias("err"),
    )


def _overview_partials(apdex: bool):
    def partials():
        sat = (~F.col("err")) & (F.col("Duration") < 500 * 1e6)
        tol = (~F.col("err")) & (F.col("Duration") >= 500 * 1e6) & (F.col("Duration") < 2000 * 1e6)
        out = {
            "SpanCount": (F.count(F.lit(1)), SUM),
            "EstimatedSpanCount": (F.sum("w"), SUM),
            "ErrorCount": (F.count_if(F.col("err")), SUM),
            "EstimatedErrorCount": (F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)), SUM),
            "DurationSumMs": (F.sum(F.col("Duration") / 1e6), SUM),
            "FirstSeen": (F.min("Timestamp"), MIN),
        }
        if apdex:
            out["ApdexSatisfied"] = (F.count_if(sat), SUM)
            out["ApdexTolerating"] = (F.count_if(tol), SUM)
        return out

    return partials


def _quantile_cols(qs: dict[str, float], scale: float = 1e6):
    return [(S.hist_quantile(q) / scale).alias(name) for name, q in qs.items()]


SERVICE_OVERVIEW_HOURLY = Rollup(
    keys=["OrgId", "Hour", "ServiceName", "DeploymentEnv", "ServiceNamespace", "CommitSha"],
    prepare=lambda raw: _entry_spans(raw, "hour"),
    partials=_overview_partials(True),
    value=lambda: F.col("Duration"),
    finalize=lambda df: df.select(
        "OrgId", "Hour", "ServiceName", "DeploymentEnv", "ServiceNamespace", "CommitSha",
        "SpanCount", "EstimatedSpanCount", "ErrorCount", "EstimatedErrorCount", "DurationSumMs",
        *_quantile_cols({"P50Ms": 0.5, "P95Ms": 0.95, "P99Ms": 0.99}),
        "FirstSeen", "ApdexSatisfied", "ApdexTolerating",
    ),
)

SERVICE_OVERVIEW_MINUTELY = Rollup(
    keys=["OrgId", "Minute", "ServiceName", "DeploymentEnv", "ServiceNamespace"],
    prepare=lambda raw: _entry_spans(raw, "minute"),
    partials=_overview_partials(False),
    value=lambda: F.col("Duration"),
    finalize=lambda df: df.select(
        "OrgId", "Minute", "ServiceName", "DeploymentEnv", "ServiceNamespace",
        "SpanCount", "EstimatedSpanCount", "ErrorCount", "EstimatedErrorCount", "DurationSumMs",
        *_quantile_cols({"P95Ms": 0.95}),
        "FirstSeen",
    ),
)


def service_overview_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly entry-span rollup per service, environment, namespace and commit."""
    return SERVICE_OVERVIEW_HOURLY.run(spans_of(spark, source))


def service_overview_minutely(spark: SparkSession, source) -> DataFrame:
    """Minute entry-span rollup per service, environment and namespace."""
    return SERVICE_OVERVIEW_MINUTELY.run(spans_of(spark, source))


def _operations_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        "OrgId",
        C.minute_of("Timestamp").alias("Minute"),
        "ServiceName",
        C.display_name().alias("DisplayName"),
        "SpanKind",
        C.deployment_env().alias("DeploymentEnv"),
        "Duration",
        C.sample_rate().alias("w"),
        C.is_error().alias("err"),
    )


SERVICE_OPERATIONS_MINUTELY = Rollup(
    keys=["OrgId", "Minute", "ServiceName", "DisplayName", "SpanKind", "DeploymentEnv"],
    prepare=_operations_rows,
    partials=lambda: {
        "SpanCount": (F.count(F.lit(1)), SUM),
        "EstimatedSpanCount": (F.sum("w"), SUM),
        "ErrorCount": (F.count_if(F.col("err")), SUM),
        "DurationSumMs": (F.sum(F.col("Duration") / 1e6), SUM),
        "MaxDurationMs": (F.max(F.col("Duration") / 1e6), MAX),
    },
    value=lambda: F.col("Duration"),
)

OPERATIONS_HOUR_KEYS = ["OrgId", "Hour", "ServiceName", "DisplayName", "SpanKind", "DeploymentEnv"]


def operations_minute_to_hour(minutes: DataFrame) -> DataFrame:
    """Cascade minute partials of service operations into hourly partials."""
    with_hour = minutes.withColumn("Hour", C.hour_of("Minute"))
    return SERVICE_OPERATIONS_MINUTELY.merge(with_hour, OPERATIONS_HOUR_KEYS)


def finalize_operations(df: DataFrame, time_col: str) -> DataFrame:
    return df.select(
        "OrgId", time_col, "ServiceName", "DisplayName", "SpanKind", "DeploymentEnv",
        "SpanCount", "EstimatedSpanCount", "ErrorCount", "DurationSumMs", "MaxDurationMs",
        *_quantile_cols({"P50Ms": 0.5, "P95Ms": 0.95}),
    )


def service_operations_hourly(spark: SparkSession, source) -> DataFrame:
    """Per service and display name: minute partials merged into hours."""
    minutes = SERVICE_OPERATIONS_MINUTELY.partial_rows(spans_of(spark, source))
    return finalize_operations(operations_minute_to_hour(minutes), "Hour")


TRACES_AGGREGATES_HOURLY = Rollup(
    keys=["OrgId", "Hour", "ServiceName", "SpanName", "SpanKind", "StatusCode", "DeploymentEnv"],
    prepare=lambda raw: raw.select(
        "OrgId", C.hour_of("Timestamp").alias("Hour"), "ServiceName", "SpanName", "SpanKind", "StatusCode",
        C.deployment_env().alias("DeploymentEnv"), "Duration", C.sample_rate().alias("w"), C.is_error().alias("err"),
    ),
    partials=lambda: {
        "Count": (F.sum("w"), SUM),
        "SpanCount": (F.count(F.lit(1)), SUM),
        "ErrorCount": (F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)), SUM),
        "DurationSumMs": (F.sum(F.col("w") * F.col("Duration") / 1e6), SUM),
        "MinDurationMs": (F.min(F.col("Duration") / 1e6), MIN),
        "MaxDurationMs": (F.max(F.col("Duration") / 1e6), MAX),
    },
    value=lambda: F.col("Duration"),
    weight=lambda: F.col("w"),
    finalize=lambda df: df.select(
        "OrgId", "Hour", "ServiceName", "SpanName", "SpanKind", "StatusCode", "DeploymentEnv",
        "Count", "SpanCount", "ErrorCount", "DurationSumMs", "MinDurationMs", "MaxDurationMs",
        *_quantile_cols({"P50Ms": 0.5, "P95Ms": 0.95, "P99Ms": 0.99}),
    ),
)


def traces_aggregates_hourly(spark: SparkSession, source) -> DataFrame:
    """Weighted hourly span aggregates per service, span name, kind and status."""
    return TRACES_AGGREGATES_HOURLY.run(spans_of(spark, source))


LOGS_AGGREGATES_HOURLY = Rollup(
    keys=["OrgId", "Hour", "ServiceName", "SeverityText", "DeploymentEnv"],
    prepare=lambda raw: raw.select(
        "OrgId", C.hour_of(C.log_time()).alias("Hour"), "ServiceName", "SeverityText",
        C.deployment_env().alias("DeploymentEnv"), "Body",
    ),
    partials=lambda: {
        "LogCount": (F.count(F.lit(1)), SUM),
        "Bytes": (F.sum(F.octet_length("Body") + 200).cast("long"), SUM),
    },
)


def logs_aggregates_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly log counts and stored byte estimate per service and severity."""
    return LOGS_AGGREGATES_HOURLY.run(tables(spark, source).logs)


def service_platforms_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly hosting platform facts per service from resource attributes."""
    spans = spans_of(spark, source)
    ra = "ResourceAttributes"
    rows = spans.select(
        "OrgId",
        C.hour_of("Timestamp").alias("Hour"),
        "ServiceName",
        C.attr(ra, "k8s.namespace.name").alias("K8sNamespace"),
        C.attr(ra, "k8s.deployment.name").alias("K8sDeployment"),
        C.attr(ra, "cloud.provider").alias("CloudProvider"),
        C.attr(ra, "telemetry.sdk.language").alias("SdkLanguage"),
        C.attr(ra, "process.runtime.name").alias("RuntimeName"),
        C.attr(ra, "k8s.pod.name").alias("pod"),
        C.attr(ra, "host.name").alias("host"),
    )
    platform = (
        F.when((F.col("K8sDeployment") != "") | (F.col("pod") != ""), "kubernetes")
        .when(F.col("CloudProvider") != "", "cloud")
        .when(F.col("host") != "", "host")
        .otherwise("unknown")
    )
    return rows.withColumn("Platform", platform).groupBy(
        "OrgId", "Hour", "ServiceName", "Platform", "K8sNamespace", "K8sDeployment", "CloudProvider", "SdkLanguage", "RuntimeName"
    ).agg(F.count(F.lit(1)).alias("SpanCount"))


def metric_catalog_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly catalog of metric names per tenant, service, type and unit."""
    t = tables(spark, source)
    cols = ["OrgId", "ServiceName", "MetricName", "MetricType", "MetricUnit", "TimeUnix", "IsMonotonic"]
    points = t.metric_points.select(*cols)
    hist = t.histogram_points.select(
        "OrgId", "ServiceName", "MetricName", F.lit("histogram").alias("MetricType"), "MetricUnit", "TimeUnix", F.lit(False).alias("IsMonotonic")
    )
    rows = points.unionByName(hist)
    return rows.groupBy("OrgId", "ServiceName", "MetricName", "MetricType", "MetricUnit", C.hour_of("TimeUnix").alias("Hour")).agg(
        F.count(F.lit(1)).alias("Points"),
        F.max("IsMonotonic").alias("IsMonotonic"),
        F.max("TimeUnix").alias("LastSeen"),
    )


def _sorted_map_key(col: str):
    """A groupable, order-free identity of a map (entries sorted by key)."""
    return F.to_json(F.array_sort(F.map_entries(F.col(col))))


def counter_last_value_hourly(spark: SparkSession, source) -> DataFrame:
    """Last value per counter series and hour (exact repeated rows once)."""
    points = tables(spark, source).metric_points
    rows = points.filter(F.col("IsMonotonic") & (F.col("MetricType") == "sum") & ~F.isnan("Value")).select(
        "OrgId", "MetricName", "ServiceName", "Attributes", "ResourceAttributes", "StartTimeUnix", "TimeUnix", "Value",
        _sorted_map_key("Attributes").alias("ak"),
        _sorted_map_key("ResourceAttributes").alias("rk"),
    )
    rows = rows.dropDuplicates(["OrgId", "MetricName", "ServiceName", "ak", "rk", "StartTimeUnix", "TimeUnix", "Value"])
    agg = rows.groupBy("OrgId", "MetricName", "ServiceName", "ak", "rk", "StartTimeUnix", C.hour_of("TimeUnix").alias("Hour")).agg(
        F.max_by(F.struct("Value", "Attributes", "ResourceAttributes"), F.struct("TimeUnix", "Value")).alias("last"),
        F.max("TimeUnix").alias("LastTime"),
        F.count(F.lit(1)).alias("Points"),
    )
    return agg.select(
        "OrgId", "MetricName", "ServiceName",
        F.col("last.Attributes").alias("Attributes"),
        F.col("last.ResourceAttributes").alias("ResourceAttributes"),
        "StartTimeUnix", "Hour",
        F.col("last.Value").alias("LastValue"),
        "LastTime", "Points",
    )


def attribute_rows(spark: SparkSession, source) -> DataFrame:
    """(OrgId, Scope, time, Key, Value) for every attribute map entry of every row."""
    t = tables(spark, source)

    def entries(df, scope, map_col, time_col):
        return df.select("OrgId", F.lit(scope).alias("Scope"), F.col(time_col).alias("t"), F.explode(map_col).alias("Key", "Value"))

    return (
        entries(t.spans, "span", "SpanAttributes", "Timestamp")
        .unionByName(entries(t.spans, "resource", "ResourceAttributes", "Timestamp"))
        .unionByName(entries(t.logs.withColumn("lt", C.log_time()), "log", "LogAttributes", "lt"))
        .unionByName(entries(t.metric_points, "metric", "Attributes", "TimeUnix"))
    )


def attribute_keys_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly inventory of attribute keys per scope with counts."""
    rows = attribute_rows(spark, source)
    return rows.groupBy("OrgId", "Scope", C.hour_of("t").alias("Hour"), "Key").agg(
        F.count(F.lit(1)).alias("Count"),
        F.count_if(F.col("Value") != "").alias("NonEmpty"),
    )


def attribute_values_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly counts of non-empty attribute values per scope and key."""
    rows = attribute_rows(spark, source).filter(F.col("Value") != "")
    return rows.groupBy("OrgId", "Scope", C.hour_of("t").alias("Hour"), "Key", "Value").agg(F.count(F.lit(1)).alias("Count"))


def service_usage_hourly(spark: SparkSession, source) -> DataFrame:
    """Rows and stored bytes per tenant, service, signal and hour."""
    t = tables(spark, source)
    traces = t.spans.select(
        "OrgId", "ServiceName", F.lit("traces").alias("Signal"), C.hour_of("Timestamp").alias("Hour"),
        (F.octet_length("SpanName") + F.octet_length("StatusMessage") + 200).alias("b"),
    )
    logs = t.logs.select(
        "OrgId", "ServiceName", F.lit("logs").alias("Signal"), C.hour_of(C.log_time()).alias("Hour"), (F.octet_length("Body") + 200).alias("b")
    )
    def metric_cols(df):
        return df.select(
            "OrgId", "ServiceName", F.lit("metrics").alias("Signal"), C.hour_of("TimeUnix").alias("Hour"),
            (F.octet_length("MetricName") + 100).alias("b"),
        )

    rows = traces.unionByName(logs).unionByName(metric_cols(t.metric_points)).unionByName(metric_cols(t.histogram_points))
    return rows.groupBy("OrgId", "ServiceName", "Signal", "Hour").agg(
        F.count(F.lit(1)).alias("Rows"), F.sum(F.col("b").cast("long")).alias("Bytes")
    )


# Statement normaliser patterns applied in this order, after lower-casing:
# quoted string literals -> '?', IN lists -> 'in (?)', numbers -> '?',
# white space runs -> ' ', then trimmed.
STRING_LITERAL = r"'[^']*'"
IN_LIST = r"\bin\s*\([^)]*\)"
NUMBER = r"[0-9]+(\.[0-9]+)?"
WHITE_SPACE = r"\s+"


def query_key(statement):
    s = F.lower(statement)
    s = F.regexp_replace(s, STRING_LITERAL, "?")
    s = F.regexp_replace(s, IN_LIST, "in (?)")
    s = F.regexp_replace(s, NUMBER, "?")
    s = F.regexp_replace(s, WHITE_SPACE, " ")
    return F.trim(s)


def db_client_rows(spans: DataFrame) -> DataFrame:
    """Client spans that call a database, with statement and normalised key."""
    rows = spans.filter((F.col("SpanKind") == "Client") & (C.attr("SpanAttributes", "db.system") != ""))
    stmt = C.db_statement()
    return rows.select(
        "OrgId", "Timestamp", "ServiceName", C.attr("SpanAttributes", "db.system").alias("DbSystem"),
        stmt.alias("Statement"), F.when(stmt == "", F.lit("")).otherwise(query_key(stmt)).alias("QueryKey"),
        "Duration", C.sample_rate().alias("w"), C.is_error().alias("err"),
    )


DB_QUERY_SHAPES_HOURLY = Rollup(
    keys=["OrgId", "Hour", "ServiceName", "DbSystem", "QueryKey"],
    prepare=lambda raw: db_client_rows(raw).withColumn("Hour", C.hour_of("Timestamp")),
    partials=lambda: {
        "Count": (F.sum("w"), SUM),
        "SpanCount": (F.count(F.lit(1)), SUM),
        "ErrorCount": (F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)), SUM),
        "DurationSumMs": (F.sum(F.col("w") * F.col("Duration") / 1e6), SUM),
        "SampleStatement": (F.max("Statement"), MAX),
    },
    value=lambda: F.col("Duration"),
    weight=lambda: F.col("w"),
    finalize=lambda df: df.select(
        "OrgId", "Hour", "ServiceName", "DbSystem", "QueryKey", "Count", "SpanCount", "ErrorCount", "DurationSumMs",
        *_quantile_cols({"P95Ms": 0.95}), "SampleStatement",
    ),
)


def db_query_shapes_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly database statement shapes per calling service."""
    return DB_QUERY_SHAPES_HOURLY.run(spans_of(spark, source))


# A database identity that is an opaque pooler config id (32 hex characters) or
# a '*.hyperdrive.local' host collapses to one readable name.
OPAQUE_DB_NAMESPACE = r"^([0-9a-fA-F]{32}|.*[.]hyperdrive[.]local)$"
OPAQUE_DB_NAME = "hyperdrive"


def db_namespace():
    sa = "SpanAttributes"
    ns = C.first_non_empty(C.attr(sa, "db.namespace"), C.attr(sa, "db.name"), C.attr(sa, "server.address"), C.attr(sa, "net.peer.name"))
    return F.when(ns.rlike(OPAQUE_DB_NAMESPACE), F.lit(OPAQUE_DB_NAME)).otherwise(ns)


def service_db_edges_hourly(spark: SparkSession, source) -> DataFrame:
    """Hourly service-to-database edges with system and namespace."""
    spans = spans_of(spark, source)
    sa = "SpanAttributes"
    system = C.first_non_empty(C.attr(sa, "db.system.name"), C.attr(sa, "db.system"))
    rows = spans.filter((F.col("SpanKind") == "Client") & (system != "")).select(
        "OrgId", C.hour_of("Timestamp").alias("Hour"), "ServiceName", system.alias("DbSystem"), db_namespace().alias("DbNamespace"),
        C.deployment_env().alias("DeploymentEnv"), "Duration", C.sample_rate().alias("w"), C.is_error().alias("err"),
    )
    return rows.groupBy("OrgId", "Hour", "ServiceName", "DbSystem", "DbNamespace", "DeploymentEnv").agg(
        F.count(F.lit(1)).alias("CallCount"),
        F.sum("w").alias("EstimatedCalls"),
        F.count_if(F.col("err")).alias("ErrorCount"),
        F.sum(F.col("Duration") / 1e6).alias("DurationSumMs"),
        F.max(F.col("Duration") / 1e6).alias("MaxDurationMs"),
    )
