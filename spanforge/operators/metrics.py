"""Metric queries: gauge/sum series, counter rates, histograms, breakdowns,
label audits and infrastructure views (pods, hosts, database storage)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import columns as C
from ..functions.ranking import keep_keys, top_k_global, top_k_per_group, with_scalars
from ..sources.tables import tables


def points_of(spark: SparkSession, source) -> DataFrame:
    return tables(spark, source).metric_points


def _label(key: str):
    """Value of a label from point attributes, else resource attributes."""
    return C.first_non_empty(C.attr("Attributes", key), C.attr("ResourceAttributes", key))


def metrics_timeseries(
    spark: SparkSession,
    source,
    metric: str = "system.cpu.utilization",
    bucket_seconds: int = 300,
    group_key: str | None = None,
    series_limit: int = 10,
) -> DataFrame:
    """Average, min, max, sum and count of one metric per bucket and group."""
    points = points_of(spark, source).filter((F.col("MetricName") == metric) & ~F.isnan("Value"))
    if group_key:
        g = _label(group_key)
        group = F.when(g == "", F.lit("all")).otherwise(g)
    else:
        group = F.lit("all")
    agg = points.groupBy(C.floor_seconds("TimeUnix", bucket_seconds).alias("Bucket"), group.alias("GroupName")).agg(
        F.avg("Value").alias("Avg"),
        F.min("Value").alias("Min"),
        F.max("Value").alias("Max"),
        F.sum("Value").alias("Sum"),
        F.count(F.lit(1)).alias("Count"),
    )
    top = top_k_global(agg.groupBy("GroupName").agg(F.sum("Count").alias("n")), [F.col("n").desc(), F.col("GroupName").asc()], series_limit)
    return keep_keys(agg, top, ["GroupName"])


def map_identity(col: str):
    """Order-free text identity of a map column, groupable and hashable."""
    return F.to_json(F.array_sort(F.map_entries(F.col(col))))


def counter_points(points: DataFrame, *labels: Column) -> DataFrame:
    """Monotonic sum points, NaN excluded, exact repeated rows once, with a
    fixed-width series hash (tenant, name, service, both maps, start epoch).
    ``labels`` are taken from the maps and kept beside it."""
    rows = points.filter(F.col("IsMonotonic") & (F.col("MetricType") == "sum") & ~F.isnan("Value")).select(
        "OrgId", "MetricName", "ServiceName", "StartTimeUnix", "TimeUnix", "Value",
        map_identity("Attributes").alias("ak"), map_identity("ResourceAttributes").alias("rk"), *labels,
    )
    rows = rows.dropDuplicates(["OrgId", "MetricName", "ServiceName", "ak", "rk", "StartTimeUnix", "TimeUnix", "Value"])
    return rows.withColumn("series", F.xxhash64("OrgId", "MetricName", "ServiceName", "ak", "rk", "StartTimeUnix"))


def counter_deltas(points: DataFrame, *labels: Column) -> DataFrame:
    """Per point: the increase since the previous point of the same series and
    start epoch (first point none, negative deltas dropped)."""
    rows = counter_points(points, *labels)
    w = Window.partitionBy("series", "OrgId", "MetricName", "ServiceName", "ak", "rk", "StartTimeUnix").orderBy("TimeUnix", "Value")
    with_prev = rows.withColumn("prev", F.lag("Value").over(w)).withColumn("prev_t", F.lag("TimeUnix").over(w))
    deltas = with_prev.filter(F.col("prev").isNotNull()).withColumn("delta", F.col("Value") - F.col("prev"))
    deltas = deltas.withColumn("dt", (F.unix_micros("TimeUnix") - F.unix_micros("prev_t")) / 1e6)
    return deltas.filter(F.col("delta") >= 0)


def metrics_rate(spark: SparkSession, source, bucket_seconds: int = 3600) -> DataFrame:
    """Increase and per-second rate of monotonic counters per bucket."""
    deltas = counter_deltas(points_of(spark, source))
    agg = deltas.groupBy("OrgId", "MetricName", "ServiceName", C.floor_seconds("TimeUnix", bucket_seconds).alias("Bucket")).agg(
        F.sum("delta").alias("Increase")
    )
    return agg.withColumn("Rate", F.col("Increase") / float(bucket_seconds))


def counter_hours(points: DataFrame) -> DataFrame:
    """What each counter series did in each hour: its increase within the hour, and its first and last value.

    With these, rates over any range need no raw points: the increase from one
    hour to the next lies between a last and a first value.
    """
    rows = counter_points(points).withColumn("Hour", C.hour_of("TimeUnix"))
    identity = F.to_json(F.struct("OrgId", "MetricName", "ServiceName", "ak", "rk", F.unix_micros("StartTimeUnix")))
    rows = rows.select("OrgId", "MetricName", "ServiceName", F.md5(identity).alias("Series"), "Hour", "TimeUnix", "Value")
    keys = ["OrgId", "MetricName", "ServiceName", "Series", "Hour"]
    step = F.col("Value") - F.lag("Value").over(Window.partitionBy(*keys).orderBy("TimeUnix", "Value"))
    place = F.struct("TimeUnix", "Value")
    return rows.withColumn("step", step).groupBy(*keys).agg(
        F.sum(F.when(F.col("step") >= 0, F.col("step"))).alias("Within"), F.min_by("Value", place).alias("First"), F.max_by("Value", place).alias("Last")
    )


def rates_from_hours(hours: DataFrame) -> DataFrame:
    """Hourly increase and rate per metric and service from the rows of :func:`counter_hours`."""
    border = F.col("First") - F.lag("Last").over(Window.partitionBy("OrgId", "MetricName", "ServiceName", "Series").orderBy("Hour"))
    steps = hours.withColumn("border", border).withColumn("border", F.when(F.col("border") >= 0, F.col("border")))
    both = F.coalesce(F.col("Within") + F.col("border"), "Within", "border")
    total = steps.groupBy("OrgId", "MetricName", "ServiceName", F.col("Hour").alias("Bucket")).agg(F.sum(both).alias("Increase"))
    return total.where("Increase is not null").withColumn("Rate", F.col("Increase") / 3600.0)


def histogram_timeseries(spark: SparkSession, source, bucket_seconds: int = 3600) -> DataFrame:
    """Histogram points per bucket: counts, sums, mean, min and max."""
    hist = tables(spark, source).histogram_points
    agg = hist.groupBy("OrgId", "MetricName", "ServiceName", C.floor_seconds("TimeUnix", bucket_seconds).alias("Bucket")).agg(
        F.count(F.lit(1)).alias("Points"),
        F.sum("Count").alias("TotalCount"),
        F.sum("Sum").alias("TotalSum"),
        F.min("Min").alias("Min"),
        F.max("Max").alias("Max"),
    )
    return agg.select(
        "OrgId", "MetricName", "ServiceName", "Bucket", "Points", "TotalCount", "TotalSum",
        C.safe_div(F.col("TotalSum"), F.col("TotalCount").cast("double"), F.lit(0.0)).alias("Avg"),
        "Min", "Max",
    )


def metrics_breakdown(spark: SparkSession, source, metric: str = "system.cpu.utilization", label: str = "host.name", limit: int = 10) -> DataFrame:
    """Average metric value per label value, points without the label dropped."""
    points = points_of(spark, source).filter((F.col("MetricName") == metric) & ~F.isnan("Value"))
    rows = points.select(_label(label).alias("Value"), F.col("Value").alias("v")).filter(F.col("Value") != "")
    agg = rows.groupBy("Value").agg(F.avg("v").alias("Avg"), F.max("v").alias("Max"), F.count(F.lit(1)).alias("Count"))
    return top_k_global(agg, [F.col("Avg").desc(), F.col("Value").asc()], limit)


def metric_label_cardinality(spark: SparkSession, source) -> DataFrame:
    """Distinct values per metric label, points carrying it and series per metric."""
    t = tables(spark, source)
    cols = ["OrgId", "MetricName", "Attributes"]
    points = t.metric_points.select(*cols).unionByName(t.histogram_points.select(*cols))
    labels = points.select("OrgId", "MetricName", F.explode("Attributes").alias("LabelKey", "v")).groupBy("OrgId", "MetricName", "LabelKey").agg(
        F.count_distinct("v").alias("DistinctValues"), F.count(F.lit(1)).alias("Points")
    )
    series = points.groupBy("OrgId", "MetricName").agg(F.count_distinct(map_identity("Attributes")).alias("SeriesCount"))
    return labels.join(series, ["OrgId", "MetricName"])


POD_CPU = "k8s.pod.cpu.limit_utilization"
POD_MEMORY = "k8s.pod.memory.limit_utilization"


def saturation_band(saturation: Column, last_seen: Column, end: Column) -> Column:
    """How near a resource is to its limits, or ``stale`` if it stopped reporting before ``end``."""
    return (
        F.when(last_seen < end - F.expr("INTERVAL 300 SECONDS"), "stale")
        .when(saturation >= 0.9, "saturated")
        .when(saturation >= 0.6, "elevated")
        .otherwise("normal")
    )


def pod_saturation(spark: SparkSession, source) -> DataFrame:
    """Kubernetes pods ranked worst first with saturation bands."""
    points = points_of(spark, source)
    end = points.agg(F.max("TimeUnix").alias("E"))
    ra = "ResourceAttributes"
    rows = points.filter(F.col("MetricName").isin(POD_CPU, POD_MEMORY) & ~F.isnan("Value")).select(
        "OrgId",
        C.attr(ra, "k8s.pod.name").alias("Pod"),
        C.attr(ra, "k8s.namespace.name").alias("Namespace"),
        C.attr(ra, "k8s.deployment.name").alias("Workload"),
        "MetricName", "Value", "TimeUnix",
    ).filter(F.col("Pod") != "")
    agg = rows.groupBy("OrgId", "Pod", "Namespace", "Workload").agg(
        F.max(F.when(F.col("MetricName") == POD_CPU, F.col("Value"))).alias("MaxCpu"),
        F.max(F.when(F.col("MetricName") == POD_MEMORY, F.col("Value"))).alias("MaxMemory"),
        F.max("TimeUnix").alias("LastSeen"),
    ).withColumn("Saturation", F.greatest("MaxCpu", "MaxMemory"))
    agg = with_scalars(agg, end)
    agg = agg.withColumn("Band", saturation_band(F.col("Saturation"), F.col("LastSeen"), F.col("E")))
    ranked = top_k_per_group(agg, ["OrgId"], [F.col("Saturation").desc_nulls_last(), F.col("Pod").asc(), F.col("Namespace").asc(), F.col("Workload").asc()], None, "Rank")
    return ranked.select("OrgId", "Pod", "Namespace", "Workload", "MaxCpu", "MaxMemory", "Saturation", "LastSeen", "Band", "Rank")


HOST_METRICS = ("system.cpu.utilization", "system.memory.utilization")


def host_gauge_timeseries(spark: SparkSession, source, bucket_seconds: int = 300) -> DataFrame:
    """Per host, CPU and memory utilisation average and maximum per bucket."""
    points = points_of(spark, source).filter(F.col("MetricName").isin(*HOST_METRICS) & ~F.isnan("Value"))
    rows = points.select("OrgId", C.attr("ResourceAttributes", "host.name").alias("Host"), "MetricName", "TimeUnix", "Value").filter(F.col("Host") != "")
    return rows.groupBy("OrgId", "Host", "MetricName", C.floor_seconds("TimeUnix", bucket_seconds).alias("Bucket")).agg(
        F.avg("Value").alias("Avg"), F.max("Value").alias("Max"), F.count(F.lit(1)).alias("Points")
    )


STORAGE_METRIC = "db.storage.used_bytes"
NO_RUNWAY_DAYS = 3650.0
MIN_RUNWAY_SAMPLES = 60


def storage_runway(spark: SparkSession, source, capacity_bytes: float = 1e12) -> DataFrame:
    """Days until database storage fills, from the least-squares slope of used bytes."""
    points = points_of(spark, source).filter((F.col("MetricName") == STORAGE_METRIC) & ~F.isnan("Value"))
    db = C.first_non_empty(C.attr("ResourceAttributes", "db.name"), F.col("ServiceName"))
    rows = points.select("OrgId", db.alias("Database"), "TimeUnix", "Value", "ServiceName", map_identity("Attributes").alias("ak"), map_identity("ResourceAttributes").alias("rk"))
    rows = rows.dropDuplicates(["OrgId", "Database", "TimeUnix", "Value", "ServiceName", "ak", "rk"])
    days = F.unix_micros("TimeUnix") / 86_400e6
    agg = rows.groupBy("OrgId", "Database").agg(
        F.count(F.lit(1)).alias("Points"),
        F.regr_slope(F.col("Value"), days).alias("slope"),
        F.max_by("Value", F.struct("TimeUnix", "Value")).alias("Latest"),
    )
    enough = F.col("Points") >= MIN_RUNWAY_SAMPLES
    slope = F.when(enough, F.col("slope"))
    runway = F.when(enough & (F.col("slope") > 0), F.least(F.lit(NO_RUNWAY_DAYS), (F.lit(capacity_bytes) - F.col("Latest")) / F.col("slope"))).otherwise(
        F.lit(NO_RUNWAY_DAYS)
    )
    return agg.select("OrgId", "Database", "Points", slope.alias("Slope"), "Latest", runway.alias("RunwayDays"))


NETWORK_METRIC = "system.network.io"


def host_inventory(spark: SparkSession, source, stale_seconds: int = 300) -> DataFrame:
    """Hosts with CPU and memory use, network bytes and when each last reported."""
    points = points_of(spark, source)
    host = C.attr("ResourceAttributes", "host.name").alias("Host")
    reported = points.filter((host != "") & ~F.isnan("Value"))
    rows = reported.select("OrgId", host, "MetricName", "MetricType", "ServiceName", "StartTimeUnix", "TimeUnix", "Value", map_identity("Attributes").alias("ak"), map_identity("ResourceAttributes").alias("rk")).distinct()
    cpu, memory = (F.when(F.col("MetricName") == name, F.col("Value")) for name in HOST_METRICS)
    use = rows.groupBy("OrgId", "Host").agg(
        F.avg(cpu).alias("AvgCpu"), F.max(cpu).alias("MaxCpu"), F.avg(memory).alias("AvgMemory"), F.max(memory).alias("MaxMemory"),
        F.max("TimeUnix").alias("LastSeen"),
    )
    moved = counter_deltas(reported.filter(F.col("MetricName") == NETWORK_METRIC), host, C.attr("Attributes", "direction").alias("direction"))
    network = moved.groupBy("OrgId", "Host").agg(
        F.sum(F.when(F.col("direction") == "receive", F.col("delta"))).alias("received"),
        F.sum(F.when(F.col("direction") == "transmit", F.col("delta"))).alias("sent"),
    )
    out = with_scalars(use.join(network, ["OrgId", "Host"], "left"), points.agg(F.max("TimeUnix").alias("end")))
    return out.select(
        "OrgId", "Host", "AvgCpu", "MaxCpu", "AvgMemory", "MaxMemory",
        F.coalesce("received", F.lit(0.0)).alias("BytesReceived"), F.coalesce("sent", F.lit(0.0)).alias("BytesSent"), "LastSeen",
        (F.unix_micros("end") - F.unix_micros("LastSeen") > stale_seconds * 1_000_000).alias("Stale"),
    )


def metrics_summary(spark: SparkSession, source, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Points, series and services per metric name and type, from ``start`` to ``end``, both included."""
    t = tables(spark, source)
    columns = ["OrgId", "MetricName", "MetricType", "ServiceName", "TimeUnix", "ResourceAttributes", "Attributes"]
    points = t.metric_points.select(*columns).unionByName(t.histogram_points.withColumn("MetricType", F.lit("histogram")).select(*columns))
    inside = C.all_of([F.col("TimeUnix") >= start if start is not None else None, F.col("TimeUnix") <= end if end is not None else None])
    series = points.filter(inside).groupBy(
        "OrgId", "MetricName", "MetricType", "ServiceName", map_identity("ResourceAttributes").alias("rk"), map_identity("Attributes").alias("ak")
    ).agg(F.count(F.lit(1)).alias("n"), F.min("TimeUnix").alias("first"), F.max("TimeUnix").alias("last"))
    return series.groupBy("OrgId", "MetricName", "MetricType").agg(
        F.sum("n").alias("Points"),
        F.count(F.lit(1)).alias("Series"),
        F.count_distinct(F.nullif("ServiceName", F.lit(""))).alias("Services"),
        F.min("first").alias("FirstSeen"),
        F.max("last").alias("LastSeen"),
    )
