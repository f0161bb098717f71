"""Prometheus text exposition bodies -> metric point rows.

Each scrape body is split into lines on the executors; ``# TYPE`` lines give
the family type, sample lines are parsed with one pattern (name, optional
label set, value, optional timestamp) and lines that do not parse are dropped
and counted. Histogram series are grouped per scrape and label set (a scrape
is small and bounded) to turn cumulative ``le`` buckets into per-bucket counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import columns as C
from .tables import tables

SAMPLE_LINE = r"^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})?[ \t]+([^ \t]+)(?:[ \t]+(-?[0-9]+))?[ \t]*$"
LABEL_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'
TYPE_LINE = r"^#[ \t]*TYPE[ \t]+([^ \t]+)[ \t]+([^ \t]+)"
LABELS_BODY = r'^\s*(?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"\s*(?:,\s*)?)*$'


def _value(text):
    t = F.lower(text)
    return (
        F.when(t.isin("+inf", "inf"), F.lit(float("inf")))
        .when(t == "-inf", F.lit(float("-inf")))
        .when(t == "nan", F.lit(float("nan")))
        .otherwise(text.try_cast("double"))
    )


def _unescape(v):
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(v, r"\\n", "\n"), r'\\"', '"'), r"\\\\", "\\\\")


def scrape_lines(scrapes: DataFrame) -> DataFrame:
    ok = scrapes.filter(F.col("status_code") == 200)
    return ok.select(
        "scrape_id", "OrgId", F.col("job").alias("ServiceName"), F.col("scraped_at").alias("TimeUnix"),
        F.regexp_extract("target_url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1).alias("instance"),
        F.posexplode(F.split("body", "\n")).alias("pos", "line"),
    ).withColumn("line", F.regexp_replace("line", r"\r$", ""))


def parse_samples(scrapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(samples with family type, malformed line counts per scrape)."""
    lines = scrape_lines(scrapes)
    types = lines.filter(F.col("line").rlike(TYPE_LINE)).select(
        "scrape_id", F.regexp_extract("line", TYPE_LINE, 1).alias("family"), F.lower(F.regexp_extract("line", TYPE_LINE, 2)).alias("type")
    ).groupBy("scrape_id", "family").agg(F.last("type").alias("type"))
    data = lines.filter(~F.col("line").startswith("#") & (F.trim("line") != ""))
    m = F.col("line").rlike(SAMPLE_LINE)
    parsed = data.select(
        "scrape_id", "OrgId", "ServiceName", "TimeUnix", "instance", "pos", "line",
        F.regexp_extract("line", SAMPLE_LINE, 1).alias("name"),
        F.regexp_extract("line", SAMPLE_LINE, 2).alias("labels_text"),
        F.regexp_extract("line", SAMPLE_LINE, 3).alias("value_text"),
        m.alias("matched"),
    ).withColumn("Value", _value(F.col("value_text")))
    good_labels = F.col("labels_text").rlike(LABELS_BODY)
    valid = F.col("matched") & F.col("Value").isNotNull() & good_labels
    bad = parsed.filter(~valid).groupBy("scrape_id", "OrgId").agg(F.count(F.lit(1)).alias("MalformedLines"))
    good = parsed.filter(valid)
    keys = F.regexp_extract_all("labels_text", F.lit(LABEL_PAIR), 1)
    vals = F.regexp_extract_all("labels_text", F.lit(LABEL_PAIR), 2)
    good = good.withColumn("labels", C.last_wins(F.arrays_zip(keys.alias("key"), F.transform(vals, _unescape).alias("value"))))
    name = F.col("name")
    candidates = F.array(
        F.struct(F.lit(0).alias("p"), name.alias("family")),
        F.struct(F.lit(1).alias("p"), F.regexp_replace(name, "_total$", "").alias("family")),
        F.struct(F.lit(2).alias("p"), F.regexp_replace(name, "_(bucket|sum|count)$", "").alias("family")),
    )
    cand = good.select("*", F.explode(candidates).alias("c")).select("*", F.col("c.family").alias("family"), F.col("c.p").alias("p")).drop("c")
    typed = cand.join(types, ["scrape_id", "family"], "left")
    fits = (
        F.col("type").isNotNull()
        & ((F.col("p") != 2) | (F.col("type").isin("histogram", "summary") & (F.col("name") != F.col("family"))))
        & ((F.col("p") != 1) | (F.col("type") == "counter"))
    )
    chosen = typed.filter(fits).groupBy("scrape_id", "pos").agg(F.min_by(F.struct("family", "type"), "p").alias("t"))
    samples = good.join(chosen, ["scrape_id", "pos"], "left").select(
        "scrape_id", "OrgId", "ServiceName", "TimeUnix", "instance", "name", "labels", "Value",
        F.coalesce(F.col("t.family"), F.col("name")).alias("family"),
        F.coalesce(F.col("t.type"), F.lit("untyped")).alias("type"),
    )
    return samples, bad


OUTPUT = ["scrape_id", "OrgId", "MetricType", "MetricName", "ServiceName", "TimeUnix", "Value", "IsMonotonic", "Count", "Sum", "BucketCounts", "ExplicitBounds", "Attributes"]


def _with_instance(labels):
    return F.map_concat(F.map_filter(labels, lambda k, v: k != "instance"), F.create_map(F.lit("instance"), F.col("instance")))


def points_from_samples(samples: DataFrame) -> DataFrame:
    none_l = F.lit(None).cast("long")
    none_d = F.lit(None).cast("double")
    none_al = F.lit(None).cast("array<bigint>")
    none_ad = F.lit(None).cast("array<double>")
    simple = samples.filter(F.col("type").isin("counter", "gauge", "untyped", "unknown") | ~F.col("type").isin("histogram", "summary"))
    simple = simple.select(
        "scrape_id", "OrgId", F.when(F.col("type") == "counter", "sum").otherwise("gauge").alias("MetricType"),
        F.col("name").alias("MetricName"), "ServiceName", "TimeUnix", "Value", (F.col("type") == "counter").alias("IsMonotonic"),
        none_l.alias("Count"), none_d.alias("Sum"), none_al.alias("BucketCounts"), none_ad.alias("ExplicitBounds"),
        _with_instance(F.col("labels")).alias("Attributes"),
    )
    summ = samples.filter(F.col("type") == "summary")
    summary_parts = summ.select(
        "scrape_id", "OrgId",
        F.when(F.col("name") == F.col("family"), "gauge").otherwise("sum").alias("MetricType"),
        F.col("name").alias("MetricName"), "ServiceName", "TimeUnix", "Value", (F.col("name") != F.col("family")).alias("IsMonotonic"),
        none_l.alias("Count"), none_d.alias("Sum"), none_al.alias("BucketCounts"), none_ad.alias("ExplicitBounds"),
        _with_instance(F.col("labels")).alias("Attributes"),
    )
    hist = samples.filter(F.col("type") == "histogram").withColumn(
        "series_labels", F.map_filter("labels", lambda k, v: k != "le")
    ).withColumn("sk", F.to_json(F.array_sort(F.map_entries("series_labels"))))
    le = F.col("labels").getItem("le")
    grouped = hist.groupBy("scrape_id", "OrgId", "ServiceName", "TimeUnix", "instance", "family", "sk").agg(
        F.first("series_labels").alias("series_labels"),
        F.collect_list(F.when(F.col("name") == F.concat(F.col("family"), F.lit("_bucket")), F.struct(_value(le).alias("le"), F.col("Value").alias("cum")))).alias("b"),
        F.max(F.when(F.col("name") == F.concat(F.col("family"), F.lit("_count")), F.col("Value"))).alias("cnt"),
        F.max(F.when(F.col("name") == F.concat(F.col("family"), F.lit("_sum")), F.col("Value"))).alias("sm"),
    )
    buckets = F.array_sort(F.filter("b", lambda x: x["le"].isNotNull()))
    counts = F.transform(
        buckets,
        lambda x, i: F.greatest(F.lit(0.0), x["cum"] - F.when(i == 0, F.lit(0.0)).otherwise(F.try_element_at(buckets, i)["cum"])).cast("long"),
    )
    histograms = grouped.select(
        "scrape_id", "OrgId", F.lit("histogram").alias("MetricType"), F.col("family").alias("MetricName"), "ServiceName", "TimeUnix",
        none_d.alias("Value"), F.lit(False).alias("IsMonotonic"), F.col("cnt").cast("long").alias("Count"), F.col("sm").alias("Sum"),
        counts.alias("BucketCounts"),
        F.transform(F.filter(buckets, lambda x: ~F.isnan(x["le"]) & (x["le"] != F.lit(float("inf")))), lambda x: x["le"]).alias("ExplicitBounds"),
        _with_instance(F.col("series_labels")).alias("Attributes"),
    )
    return simple.select(*OUTPUT).unionByName(summary_parts.select(*OUTPUT)).unionByName(histograms.select(*OUTPUT))


def ingest_prometheus_scrapes(spark: SparkSession, source) -> DataFrame:
    """Metric point rows parsed from successful scrapes."""
    samples, _ = parse_samples(tables(spark, source).scrape_bodies)
    return points_from_samples(samples)


def malformed_scrape_lines(spark: SparkSession, source) -> DataFrame:
    """Sample lines that did not parse, counted per scrape."""
    _, bad = parse_samples(tables(spark, source).scrape_bodies)
    return bad
