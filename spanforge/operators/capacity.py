"""How close clusters and databases are to their limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..functions.ranking import with_scalars
from .metrics import POD_CPU, POD_MEMORY, map_identity, points_of, saturation_band

#: The resource attribute that names each kind of Kubernetes resource.
NAMES = {"pod": "k8s.pod.name", "workload": "k8s.deployment.name", "node": "k8s.node.name"}
RESOURCE = ["OrgId", "Kind", "Namespace", "Name"]
CONNECTIONS = "db.connections.open"


def pod_samples(points: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """CPU and memory use of pods at each time, once for every resource of ``kinds`` that a pod belongs to.

    Nodes stand outside namespaces. Repeated points count once.
    """
    label = lambda key: C.attr("ResourceAttributes", key)
    resources = [
        F.struct(F.lit(k).alias("Kind"), (F.lit("") if k == "node" else label("k8s.namespace.name")).alias("Namespace"), label(NAMES[k]).alias("Name")) for k in kinds
    ]
    rows = points.where(F.col("MetricName").isin(POD_CPU, POD_MEMORY) & ~F.isnan("Value")).select(
        "OrgId", F.concat_ws("/", label("k8s.namespace.name"), label(NAMES["pod"])).alias("Pod"), "TimeUnix", "MetricName", "Value", F.inline(F.array(*resources))
    )
    value = lambda metric: F.max(F.when(F.col("MetricName") == metric, F.col("Value")))
    return rows.where("Name <> ''").groupBy(*RESOURCE, "Pod", "TimeUnix").agg(value(POD_CPU).alias("Cpu"), value(POD_MEMORY).alias("Memory"))


def resource_usage(spark: SparkSession, source, kinds: tuple[str, ...] = ("workload", "node")) -> DataFrame:
    """Use of each resource by its pods, with the pod nearest to its limits and a band from normal to saturated."""
    points = points_of(spark, source)
    use = pod_samples(points, kinds).withColumn("use", F.greatest("Cpu", "Memory")).groupBy(*RESOURCE).agg(
        F.count_distinct("Pod").alias("Pods"),
        F.avg("Cpu").alias("AvgCpu"), F.max("Cpu").alias("MaxCpu"), F.avg("Memory").alias("AvgMemory"), F.max("Memory").alias("MaxMemory"),
        F.max(F.struct("use", "Pod")).getField("Pod").alias("BusiestPod"),
        F.max("TimeUnix").alias("LastSeen"),
    )
    timed = with_scalars(use, points.agg(F.max("TimeUnix").alias("end")))
    band = saturation_band(F.greatest("MaxCpu", "MaxMemory"), F.col("LastSeen"), F.col("end"))
    return timed.withColumn("Band", band).drop("end")


def saturation_summary(spark: SparkSession, source) -> DataFrame:
    """How many pods, workloads and nodes of each tenant are in each band."""
    use = resource_usage(spark, source, tuple(NAMES))
    return use.groupBy("OrgId", "Kind", "Band").agg(F.count(F.lit(1)).alias("Resources"), F.max(F.greatest("MaxCpu", "MaxMemory")).alias("Highest"))


def resource_usage_timeseries(spark: SparkSession, source, kinds: tuple[str, ...] = ("workload", "node"), bucket_seconds: int = 300) -> DataFrame:
    """Mean and highest use among the pods of each resource per time bucket."""
    rows = pod_samples(points_of(spark, source), kinds)
    return rows.groupBy(*RESOURCE, C.floor_seconds("TimeUnix", bucket_seconds).alias("Bucket")).agg(
        F.count_distinct("Pod").alias("Pods"),
        F.avg("Cpu").alias("AvgCpu"), F.max("Cpu").alias("MaxCpu"), F.avg("Memory").alias("AvgMemory"), F.max("Memory").alias("MaxMemory"),
    )


def connection_peaks(spark: SparkSession, source, bucket_seconds: int = 300) -> DataFrame:
    """The most connections that each database had open at once, over all its branches and clients.

    Clients report at different times, so what counts of each in a time bucket is
    its last value there; ``PeakAt`` is the first bucket with the highest sum.
    """
    label = lambda key: C.attr("ResourceAttributes", key)
    points = points_of(spark, source).where((F.col("MetricName") == CONNECTIONS) & ~F.isnan("Value") & (label("db.name") != ""))
    reporter = [F.col("ServiceName"), map_identity("ResourceAttributes").alias("rk"), map_identity("Attributes").alias("ak")]
    last = points.groupBy("OrgId", label("db.name").alias("Database"), label("db.branch").alias("Branch"), *reporter, C.floor_seconds("TimeUnix", bucket_seconds).alias("Bucket")).agg(
        F.max_by("Value", F.struct("TimeUnix", "Value")).alias("open")
    )
    at_once = last.groupBy("OrgId", "Database", "Bucket").agg(F.sum("open").alias("open"), F.collect_set("Branch").alias("branches"))
    return at_once.groupBy("OrgId", "Database").agg(
        F.max("open").alias("PeakConnections"),
        F.max(F.struct("open", (-F.unix_micros("Bucket")).alias("at"))).getField("at").alias("at"),
        F.avg("open").alias("AvgConnections"),
        F.size(F.array_distinct(F.flatten(F.collect_set("branches")))).alias("Branches"),
    ).select("OrgId", "Database", "PeakConnections", F.timestamp_micros(-F.col("at")).alias("PeakAt"), "AvgConnections", "Branches")
