"""Access to the telemetry tables by name.

A :class:`Tables` is either rooted at a folder holding ``<name>.parquet``
datasets, or built from DataFrames directly (tests, streaming micro-batches).
Every query in the library takes ``(spark, source)`` where ``source`` is a
folder path or a ``Tables``; the query reads only the tables and columns it
needs, so Parquet column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SIGNAL_TABLES = (
    "spans",
    "logs",
    "metric_points",
    "histogram_points",
    "session_rows",
    "session_events",
    "otlp_exports",
    "scrape_bodies",
    "alert_rules",
)


class Tables:
    """Named tables of one data set, read lazily."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if not self.root:
            raise KeyError(f"table {name!r} is not available")
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


def existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet dataset a job may have written before, or None if there is none yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def tables(spark: SparkSession, source) -> Tables:
    """Normalise a folder path or an existing :class:`Tables`."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
