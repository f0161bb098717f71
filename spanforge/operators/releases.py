"""Whether a release made its service worse than the release before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import columns as C
from ..functions.sketch import interpolated_quantile
from .errors import exception_type, is_error_event
from .traces import spans_of

PLACE = ["OrgId", "ServiceName", "DeploymentEnv"]


def release_spans(spans: DataFrame) -> DataFrame:
    """Spans that name the release they ran in, as ``Release``, with their environment."""
    named = spans.withColumns({"DeploymentEnv": C.deployment_env(), "Release": C.attr("ResourceAttributes", "deployment.commit_sha")})
    return named.where("Release <> ''")


def new_error_types(spans: DataFrame, releases: DataFrame) -> DataFrame:
    """``NewErrorTypes`` per release: the error types that no earlier release of its service had.

    ``releases`` has one row per release with its ``FirstSeen``. Error types are
    brought down to one row per release before they meet it.
    """
    found = spans.where(is_error_event()).select(*PLACE, "Release", exception_type().alias("ErrorType")).where("ErrorType <> ''").distinct()
    first = found.join(releases.select(*PLACE, "Release", "FirstSeen"), [*PLACE, "Release"]).groupBy(*PLACE, "ErrorType").agg(
        F.min(F.struct("FirstSeen", "Release")).getField("Release").alias("Release")
    )
    return first.groupBy(*PLACE, "Release").agg(F.array_sort(F.collect_list("ErrorType")).alias("NewErrorTypes"))


def release_regressions(spark: SparkSession, source, error_ratio: float = 1.5, latency_ratio: float = 2.0) -> DataFrame:
    """Each release of a service next to the one before it, with what got worse.

    Releases follow each other by their first entry span. More than
    ``error_ratio`` times the error rate, or ``latency_ratio`` times the 95th
    percentile of the release before, counts as worse; a release before it
    without errors gives nothing to compare with.
    """
    spans = release_spans(spans_of(spark, source))
    entries = spans.where(C.is_entry_span()).select(*PLACE, "Release", "Timestamp", "Duration", C.sample_rate().alias("w"), C.is_error().alias("err"))
    totals = entries.groupBy(*PLACE, "Release").agg(
        F.min("Timestamp").alias("FirstSeen"),
        F.count(F.lit(1)).alias("SpanCount"),
        (F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("ErrorRate"),
    )
    p95 = interpolated_quantile(entries, [*PLACE, "Release"], "Duration", 0.95, "p95")
    before = Window.partitionBy(*PLACE).orderBy("FirstSeen", "Release")

    def worse(measure: str, ratio: float):
        last = F.lag(measure).over(before)
        return F.coalesce((last > 0) & (F.col(measure) > ratio * last), F.lit(False))

    compared = totals.join(p95, [*PLACE, "Release"]).withColumn("P95Ms", F.col("p95") / 1e6).select(
        *PLACE, "Release", "FirstSeen", F.lag("Release").over(before).alias("PreviousRelease"), "SpanCount", "ErrorRate", "P95Ms",
        worse("ErrorRate", error_ratio).alias("ErrorRateUp"), worse("P95Ms", latency_ratio).alias("LatencyUp"),
    )
    fresh = compared.join(new_error_types(spans, totals), [*PLACE, "Release"], "left")
    nothing = F.array().cast("array<string>")
    return fresh.withColumn("NewErrorTypes", F.when(F.col("PreviousRelease").isNull(), nothing).otherwise(F.coalesce("NewErrorTypes", nothing)))
