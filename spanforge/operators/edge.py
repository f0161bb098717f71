"""Traffic at the network edge, from groups that an analytics service has counted already.

Each group stands for the requests of five minutes that agree in a few
dimensions. Its events are sampled, so they are multiplied by the sampling
interval; bytes, visits and errors arrive corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import columns as C
from ..session import scratch_dir
from ..sources.batches import BatchTables, schema_of
from ..sources.tables import tables
from .metrics import map_identity

UNKNOWN = "unknown"
CACHE_HITS = ("hit", "stale", "revalidated", "updating")
COUNTERS = ("bytes", "visits", "errors")
QUANTILES = {"p50": "0.5", "p95": "0.95", "p99": "0.99"}


def unique_groups(groups: DataFrame) -> DataFrame:
    """Groups delivered twice as equal rows count once."""
    plain = [c for c in groups.columns if c != "dimensions"]
    return groups.withColumn("__dimensions", map_identity("dimensions")).dropDuplicates([*plain, "__dimensions"]).drop("__dimensions")


def estimated_requests() -> Column:
    """The real events behind a group; null where it counts none. An unusable interval reads 1."""
    interval = F.col("sample_interval")
    usable = (interval > 0) & ~F.isnan(interval) & (interval < float("inf"))
    return F.floor(F.col("events") * F.when(usable, interval).otherwise(1.0) + 0.5).cast("long")


def tidy_dimensions() -> Column:
    """Dimensions with few different values: paths without query, protocols by version, HTTP statuses by class."""

    def tidy(key: Column, value: Column) -> Column:
        status_class = F.when(value.rlike("^[1-5][0-9]{2}$"), F.concat(F.substring(value, 1, 1), F.lit("xx")))
        changed = (
            F.when(key == "path", F.substring_index(value, "?", 1))
            .when(key == "protocol", F.regexp_replace(value, "(?i)^HTTP/", ""))
            .when((key == "status") & (F.col("dataset") == "http"), status_class)
            .otherwise(value)
        )
        return F.coalesce(F.nullif(changed, F.lit("")), F.lit(UNKNOWN))

    return F.transform_values("dimensions", tidy)


def edge_points(groups: DataFrame) -> DataFrame:
    """One metric point per measure of each group; counters of 0 or less give none."""

    def point(kind: str, name: str, value: Column, attributes: Column) -> Column:
        return F.struct(F.lit(kind).alias("MetricType"), F.lit(name).alias("measure"), value.cast("double").alias("Value"), attributes.alias("Attributes"))

    tidy = F.col("tidy")
    points = [point("sum", "events", estimated_requests(), tidy), *(point("sum", c, F.col(c), tidy) for c in COUNTERS), point("gauge", "depth", F.col("depth"), tidy)]
    others = F.map_filter(tidy, lambda key, _: key != "quantile")
    points += [point("gauge", "latency", F.col(c), F.map_concat(others, F.create_map(F.lit("quantile"), F.lit(q)))) for c, q in QUANTILES.items()]
    kept = F.filter(F.array(*points), lambda p: p["Value"].isNotNull() & ((p["MetricType"] == "gauge") | (p["Value"] > 0)))
    rows = groups.withColumn("tidy", tidy_dimensions()).select("OrgId", "dataset", "resource", "bucket", F.inline(kept))
    return rows.select(
        "OrgId", "MetricType", F.concat(F.lit("edge."), "dataset", F.lit("."), "measure").alias("MetricName"),
        F.concat(F.lit("edge/"), "resource").alias("ServiceName"), F.col("bucket").alias("TimeUnix"), "Value", "Attributes",
    )


KINDS = {"sum": "edge_counters", "gauge": "edge_gauges"}
LOADED = "group_id long, digest long"


def edge_metrics_ingest(spark: SparkSession, source, store: str | None = None) -> DataFrame:
    """Load the groups that ``store`` does not hold yet as metric points, and return all its points.

    Counters and gauges go to tables of their own, by tenant and day. The record
    of loaded groups is committed together with them, so a load that is repeated,
    or stopped at any point and run again, stores no group twice.
    """
    data = BatchTables(spark, store or scratch_dir(spark, "edge-metrics"))
    groups = unique_groups(tables(spark, source).edge_groups)
    digest = F.xxhash64(*[c for c in groups.columns if c != "dimensions"], map_identity("dimensions"))
    fresh = groups.withColumn("digest", digest).join(data.read("edge_loaded", LOADED + ", Batch string"), ["group_id", "digest"], "left_anti")
    if not fresh.isEmpty():
        batch = data.new_batch()
        for kind, table in KINDS.items():
            data.write(batch, table, edge_points(fresh).where(F.col("MetricType") == kind), "TimeUnix")
        data.write(batch, "edge_loaded", fresh.select("group_id", "digest"))
        data.commit(batch)
    like = edge_points(groups)
    counters, gauges = (data.read(table, schema_of(like, "Tenant string", "Day date", "Batch string")).select(*like.columns) for table in KINDS.values())
    return counters.unionByName(gauges)


def _zones(groups: DataFrame) -> DataFrame:
    requests = F.coalesce(estimated_requests(), F.lit(0))
    failed = (F.col("dataset") == "http") & F.coalesce(F.col("dimensions")["status"].rlike("^5[0-9]{2}$"), F.lit(False))
    return groups.select(
        "OrgId", F.col("resource").alias("Zone"), "dataset", "bucket", "dimensions", requests.alias("R"), F.when(failed, requests).otherwise(0).alias("Failed"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce("visits", F.lit(0)).alias("visits"),
    )


def edge_zone_traffic(spark: SparkSession, source) -> DataFrame:
    """Requests, server errors, cache hits, bytes and visits per edge zone and hour."""
    rows = _zones(unique_groups(tables(spark, source).edge_groups.where("dataset = 'http'")))
    hit = F.coalesce(F.col("dimensions")["cache_status"].isin(*CACHE_HITS), F.lit(False))
    total = rows.groupBy("OrgId", "Zone", C.hour_of("bucket").alias("Hour")).agg(
        F.sum("R").alias("Requests"), F.sum("Failed").alias("ServerErrors"), F.sum(F.when(hit, F.col("R")).otherwise(0)).alias("CacheHits"),
        F.sum("bytes").alias("Bytes"), F.sum("visits").alias("Visits"),
    )
    share = lambda part: C.safe_div(F.col(part), F.col("Requests"), F.lit(0.0))
    return total.select(
        "OrgId", "Zone", "Hour", "Requests", "ServerErrors", share("ServerErrors").alias("ErrorRate"), "CacheHits", share("CacheHits").alias("CacheHitRate"), "Bytes", "Visits",
    )


#: The dimensions reported for each dataset: their names there and in the report.
BREAKDOWNS = {
    "http": {"status": "status_class", "cache_status": "cache_status", "host": "host"},
    "path": {"path": "path"},
    "country": {"country": "country"},
    "client": {"method": "method", "protocol": "protocol", "device": "device"},
}


def edge_traffic_breakdown(spark: SparkSession, source) -> DataFrame:
    """Requests, server errors and bytes per edge zone by every value of eight dimensions.

    ``Coverage`` compares the requests of a dimension with all requests of the
    zone, as some datasets see only part of the traffic.
    """
    groups = unique_groups(tables(spark, source).edge_groups.where(F.col("dataset").isin(*BREAKDOWNS)))
    rows = _zones(groups).withColumn("tidy", tidy_dimensions())

    def listed(names: dict[str, str]) -> Column:
        return F.array(*[F.struct(F.lit(shown).alias("Dimension"), F.coalesce(F.col("tidy")[name], F.lit(UNKNOWN)).alias("Value")) for name, shown in names.items()])

    found = F.coalesce(*[F.when(F.col("dataset") == dataset, listed(names)) for dataset, names in BREAKDOWNS.items()])
    values = rows.select("OrgId", "Zone", "R", "Failed", "bytes", F.inline(found)).groupBy("OrgId", "Zone", "Dimension", "Value").agg(
        F.sum("R").alias("Requests"), F.sum("Failed").alias("ServerErrors"), F.sum("bytes").alias("Bytes")
    )
    totals = values.groupBy("OrgId", "Zone", "Dimension").agg(F.sum("Requests").alias("covered"))
    every = totals.where("Dimension = 'status_class'").select("OrgId", "Zone", F.col("covered").alias("every"))
    shares = totals.join(every, ["OrgId", "Zone"], "left").select("OrgId", "Zone", "Dimension", C.safe_div(F.col("covered"), F.col("every")).alias("Coverage"))
    return values.join(shares, ["OrgId", "Zone", "Dimension"])
