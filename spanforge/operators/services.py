"""Service-level queries over entry spans: overview tables, period comparison,
apdex, releases, liveness and the weekly digest.

Throughput is always the weighted count (sum of sampling weights); error rates
are weighted shares; latency quantiles are unweighted over stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions.facets import facet_counts
from ..functions.ranking import top_k_per_group, with_scalars
from .traces import QUANTILE_ACCURACY, covered_seconds, spans_of


def _entry_rows(spans: DataFrame) -> DataFrame:
    return spans.filter(C.is_entry_span()).select(
        "OrgId",
        "ServiceName",
        "Timestamp",
        "Duration",
        "SpanName",
        C.deployment_env().alias("DeploymentEnv"),
        C.attr("ResourceAttributes", "deployment.commit_sha").alias("CommitSha"),
        C.sample_rate().alias("w"),
        C.is_error().alias("err"),
    )


def service_overview(spark: SparkSession, source, commits_limit: int = 20) -> DataFrame:
    """Per service and environment: throughput, errors, latency, first seen, recent commits."""
    spans = spans_of(spark, source)
    rows = _entry_rows(spans)
    keys = ["OrgId", "ServiceName", "DeploymentEnv"]
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("SpanCount"),
        F.sum("w").alias("EstimatedCount"),
        F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)).alias("ErrW"),
        F.percentile_approx("Duration", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"),
        F.min("Timestamp").alias("FirstSeen"),
    )
    per_commit = rows.filter(F.col("CommitSha") != "").groupBy(*keys, "CommitSha").agg(F.count(F.lit(1)).alias("n"))
    top_commits = top_k_per_group(per_commit, keys, [F.col("n").desc(), F.col("CommitSha").asc()], commits_limit)
    commits = top_commits.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("CommitSha").alias("c")))).alias("cs")
    ).select(*keys, F.transform("cs", lambda x: x["c"]).alias("Commits"))
    minutes = covered_seconds(spans).select((F.col("Seconds") / 60.0).alias("Minutes"))
    out = with_scalars(agg.join(commits, keys, "left"), minutes)
    return out.select(
        *keys,
        "SpanCount",
        "EstimatedCount",
        C.safe_div(F.col("ErrW"), F.col("EstimatedCount"), F.lit(0.0)).alias("ErrorRate"),
        C.safe_div(F.col("EstimatedCount"), F.col("Minutes")).alias("ThroughputPerMin"),
        (F.col("q")[0] / 1e6).alias("P50Ms"),
        (F.col("q")[1] / 1e6).alias("P95Ms"),
        (F.col("q")[2] / 1e6).alias("P99Ms"),
        "FirstSeen",
        F.coalesce(F.col("Commits"), F.array().cast("array<string>")).alias("Commits"),
    )


def _pct_change(cur, prev):
    """(cur - prev) / prev * 100; 0 when both are 0; null when only prev is 0."""
    return F.when((prev == 0) & (cur == 0), F.lit(0.0)).when(prev == 0, F.lit(None).cast("double")).otherwise((cur - prev) / prev * 100.0)


def service_overview_compare(spark: SparkSession, source, split=None) -> DataFrame:
    """Weighted throughput, error rate and p95 of each service in two adjacent weeks."""
    spans = spans_of(spark, source)
    if split is None:
        bounds = spans.agg(F.min("Timestamp").alias("lo"), F.max("Timestamp").alias("hi"))
        t = bounds.select(
            C.day_of(F.timestamp_micros(((F.unix_micros("lo") + F.unix_micros("hi")) / 2).cast("long"))).alias("T")
        )
    else:
        t = spark.range(1).select(F.lit(split).cast("timestamp").alias("T"))
    rows = with_scalars(_entry_rows(spans), t)
    cur = (F.col("Timestamp") >= F.col("T")) & (F.col("Timestamp") < F.col("T") + F.expr("INTERVAL 7 DAYS"))
    prev = (F.col("Timestamp") >= F.col("T") - F.expr("INTERVAL 7 DAYS")) & (F.col("Timestamp") < F.col("T"))
    rows = rows.filter(cur | prev).withColumn("cur", cur)
    agg = rows.groupBy("OrgId", "ServiceName").agg(
        F.sum(F.when(F.col("cur"), F.col("w")).otherwise(0.0)).alias("CurCount"),
        F.sum(F.when(~F.col("cur"), F.col("w")).otherwise(0.0)).alias("PrevCount"),
        F.sum(F.when(F.col("cur") & F.col("err"), F.col("w")).otherwise(0.0)).alias("CurErr"),
        F.sum(F.when(~F.col("cur") & F.col("err"), F.col("w")).otherwise(0.0)).alias("PrevErr"),
        F.percentile_approx(F.when(F.col("cur"), F.col("Duration")), 0.95, QUANTILE_ACCURACY).alias("cp95"),
        F.percentile_approx(F.when(~F.col("cur"), F.col("Duration")), 0.95, QUANTILE_ACCURACY).alias("pp95"),
    )
    return agg.select(
        "OrgId",
        "ServiceName",
        "CurCount",
        "PrevCount",
        C.safe_div(F.col("CurErr"), F.col("CurCount")).alias("CurErrorRate"),
        C.safe_div(F.col("PrevErr"), F.col("PrevCount")).alias("PrevErrorRate"),
        (F.col("cp95") / 1e6).alias("CurP95Ms"),
        (F.col("pp95") / 1e6).alias("PrevP95Ms"),
        _pct_change(F.col("CurCount"), F.col("PrevCount")).alias("ChangePct"),
    )


def apdex_counts(duration_ns, err, threshold_ms: float):
    """(satisfied, tolerating) predicates; error rows are always frustrated."""
    t_ns = float(threshold_ms) * 1e6
    ok = ~err
    return ok & (duration_ns < t_ns), ok & (duration_ns >= t_ns) & (duration_ns < 4 * t_ns)


def service_apdex_timeseries(spark: SparkSession, source, threshold_ms: float = 500.0, bucket_seconds: int = 3600) -> DataFrame:
    """Apdex per service and time bucket."""
    rows = _entry_rows(spans_of(spark, source))
    sat, tol = apdex_counts(F.col("Duration"), F.col("err"), threshold_ms)
    agg = rows.groupBy("OrgId", "ServiceName", C.floor_seconds("Timestamp", bucket_seconds).alias("Bucket")).agg(
        F.count(F.lit(1)).alias("Total"),
        F.count_if(sat).alias("Satisfied"),
        F.count_if(tol).alias("Tolerating"),
    )
    return agg.withColumn("Apdex", F.round((F.col("Satisfied") + F.col("Tolerating") / 2.0) / F.col("Total"), 4))


def service_releases_timeline(spark: SparkSession, source, bucket_seconds: int = 3600) -> DataFrame:
    """Entry-span counts and errors per service, commit and time bucket."""
    rows = _entry_rows(spans_of(spark, source))
    return rows.groupBy("OrgId", "ServiceName", C.floor_seconds("Timestamp", bucket_seconds).alias("Bucket"), "CommitSha").agg(
        F.sum("w").alias("Count"),
        F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)).alias("ErrorCount"),
        F.count(F.lit(1)).alias("SpanCount"),
    )


def service_liveness(spark: SparkSession, source, now=None) -> DataFrame:
    """Minutes with data, recent versus prior volume, last seen and a verdict per service."""
    spans = spans_of(spark, source)
    if now is None:
        now_df = spans.agg(F.max("Timestamp").alias("now"))
    else:
        now_df = spark.range(1).select(F.lit(now).cast("timestamp").alias("now"))
    rows = with_scalars(_entry_rows(spans), now_df)
    recent = (F.col("Timestamp") >= F.col("now") - F.expr("INTERVAL 1 HOUR")) & (F.col("Timestamp") <= F.col("now"))
    prior = (F.col("Timestamp") >= F.col("now") - F.expr("INTERVAL 25 HOURS")) & (F.col("Timestamp") < F.col("now") - F.expr("INTERVAL 1 HOUR"))
    agg = rows.groupBy("OrgId", "ServiceName").agg(
        F.count_distinct(F.when(recent, C.minute_of("Timestamp"))).alias("MinutesWithData"),
        F.count_if(recent).alias("RecentRaw"),
        F.sum(F.when(recent, F.col("w")).otherwise(0.0)).alias("RecentEstimated"),
        F.count_if(prior).alias("PriorRaw"),
        F.sum(F.when(prior, F.col("w")).otherwise(0.0)).alias("PriorEstimated"),
        F.max(F.when(F.col("Timestamp") <= F.col("now"), F.col("Timestamp"))).alias("LastSeen"),
    )
    r = F.col("RecentEstimated")
    p = F.col("PriorEstimated") / 24.0
    recent_w = F.col("RecentEstimated") / F.col("RecentRaw")
    prior_w = F.col("PriorEstimated") / F.col("PriorRaw")
    verdict = (
        F.when(F.col("RecentRaw") == 0, "no_data")
        .when((p > 0) & (r / p < 0.5), "volume_collapsed")
        .when((F.col("PriorRaw") > 0) & (F.abs(recent_w - prior_w) / prior_w > 0.2), "sampling_changed")
        .otherwise("ok")
    )
    return agg.withColumn("Verdict", verdict)


def weekly_digest(spark: SparkSession, source, top: int = 10) -> DataFrame:
    """Week-on-week change per service: top services by requests and by error rate."""
    spans = spans_of(spark, source)
    end = spans.agg((C.day_of(F.max("Timestamp")) + F.expr("INTERVAL 1 DAY")).alias("end"))
    rows = with_scalars(_entry_rows(spans), end)
    cur = (F.col("Timestamp") >= F.col("end") - F.expr("INTERVAL 7 DAYS")) & (F.col("Timestamp") < F.col("end"))
    prev = (F.col("Timestamp") >= F.col("end") - F.expr("INTERVAL 14 DAYS")) & (F.col("Timestamp") < F.col("end") - F.expr("INTERVAL 7 DAYS"))
    agg = rows.filter(cur | prev).withColumn("cur", cur).groupBy("OrgId", "ServiceName").agg(
        F.sum(F.when(F.col("cur"), F.col("w")).otherwise(0.0)).alias("Requests"),
        F.sum(F.when(~F.col("cur"), F.col("w")).otherwise(0.0)).alias("PrevRequests"),
        F.sum(F.when(F.col("cur") & F.col("err"), F.col("w")).otherwise(0.0)).alias("CurErr"),
        F.sum(F.when(~F.col("cur") & F.col("err"), F.col("w")).otherwise(0.0)).alias("PrevErr"),
    )
    agg = agg.select(
        "OrgId",
        "ServiceName",
        "Requests",
        "PrevRequests",
        C.safe_div(F.col("CurErr"), F.col("Requests"), F.lit(0.0)).alias("ErrorRate"),
        C.safe_div(F.col("PrevErr"), F.col("PrevRequests"), F.lit(0.0)).alias("PrevErrorRate"),
        F.when(F.col("PrevRequests") == 0, F.when(F.col("Requests") > 0, 100.0).otherwise(0.0))
        .otherwise((F.col("Requests") - F.col("PrevRequests")) / F.col("PrevRequests") * 100.0)
        .alias("ChangePct"),
    )
    by_requests = top_k_per_group(
        agg, ["OrgId"], [F.col("Requests").desc(), F.col("ServiceName").asc()], top, "Rank"
    ).withColumn("List", F.lit("requests")).withColumn("IsNew", F.lit(False))
    by_errors = top_k_per_group(
        agg.filter(F.col("Requests") >= 1), ["OrgId"], [F.col("ErrorRate").desc(), F.col("ServiceName").asc()], top, "Rank"
    )
    prev_errors = top_k_per_group(
        agg.filter(F.col("PrevRequests") >= 1), ["OrgId"], [F.col("PrevErrorRate").desc(), F.col("ServiceName").asc()], top
    ).select("OrgId", "ServiceName", F.lit(True).alias("was_listed"))
    by_errors = (
        by_errors.join(prev_errors, ["OrgId", "ServiceName"], "left")
        .withColumn("IsNew", F.col("was_listed").isNull())
        .withColumn("List", F.lit("errors"))
    )
    cols = ["OrgId", "List", "Rank", "ServiceName", "Requests", "ErrorRate", "ChangePct", "IsNew"]
    return by_requests.select(*cols).unionByName(by_errors.select(*cols))


def services_facets(spark: SparkSession, source) -> DataFrame:
    """Entry spans per environment, namespace, commit and service."""
    return facet_counts(spans_of(spark, source).filter(C.is_entry_span()), {
        "environment": C.deployment_env(),
        "namespace": C.attr("ResourceAttributes", "service.namespace"),
        "commit_sha": C.attr("ResourceAttributes", "deployment.commit_sha"),
        "service": F.col("ServiceName"),
    })
