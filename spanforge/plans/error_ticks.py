"""Scheduled pass that keeps the list of error issues up to date.

A store holds errors by minute and issue in finished hours, and the issues as
they were after each pass. A pass reads raw spans only for new hours and for
those that grew since, so errors that arrive late still count; the first pass
reads all. A pass that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..operators.errors import error_events, fingerprints_minutely, issues_from_minutes
from ..operators.traces import spans_of
from ..session import scratch_dir
from ..sources.batches import BatchTables, schema_of
from .hourly import HOUR, HourlyTable

ISSUE = ["OrgId", "FingerprintHash"]


def error_minutes(spans: DataFrame, hours) -> DataFrame:
    """Errors by minute and issue in some hours of the spans."""
    return fingerprints_minutely(error_events(spans.where(hours("Timestamp")))).withColumn("Hour", C.hour_of("Minute"))


def tick(spark: SparkSession, spans: DataFrame, store: str, open_hours: int = 48) -> DataFrame:
    """Bring the issues in ``store`` up to date with ``spans`` and return them.

    ``Status`` tells what this pass found of an issue: ``new`` if it had none
    before, ``ongoing`` if there are more errors of it, else ``quiet``. ``Ticks``
    counts the passes that found errors of it. Late spans are looked for in the
    last ``open_hours`` before the newest stored hour.
    """
    minutes = HourlyTable(spark, f"{store}/minutes", error_minutes)
    stored = minutes.stored_hours()
    minutes.fill(spans, (max(stored) - open_hours) * HOUR if stored else None)
    found = issues_from_minutes(minutes.rows(spans))

    passes = BatchTables(spark, f"{store}/issues")
    kept = schema_of(found, "Status string", "Ticks int", "Batch string")
    newest = passes.read("passes", "Batch string").agg(F.max("Batch")).first()[0]
    before = passes.read("issues", kept).where(F.col("Batch") == newest).select(*ISSUE, F.col("Count").alias("before"), F.col("Ticks").alias("ticks"))
    more: Column = F.col("Count") > F.coalesce("before", F.lit(0))
    issues = found.join(before, ISSUE, "left").select(
        *found.columns,
        F.when(F.col("before").isNull(), "new").when(more, "ongoing").otherwise("quiet").alias("Status"),
        (F.coalesce("ticks", F.lit(0)) + more.cast("int")).alias("Ticks"),
    )
    batch = passes.new_batch()
    passes.write(batch, "issues", issues)
    passes.write(batch, "passes", spark.range(1))
    passes.commit(batch)
    return passes.read("issues", kept).where(F.col("Batch") == batch).drop("Batch")


def error_issue_tick(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """One pass over the error issues of ``store``.

    Without a store, a new one is filled up to the newest day first, so that the
    result tells what that day brought.
    """
    spans = spans_of(spark, source)
    if store is None:
        store = scratch_dir(spark, "error-issues")
        newest = spans.agg(F.unix_micros(C.day_of(F.max("Timestamp")))).first()[0] or 0
        tick(spark, spans.where(F.col("Timestamp") < F.timestamp_micros(F.lit(newest))), store)
    return tick(spark, spans, store)
