"""Ingest-time span rules: attribute key mappings per tenant and trace-consistent sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import columns as C
from .tables import tables

MAPPING_SCHEMA = "OrgId string, scope string, source_key string, target_key string, operation string"

# Deprecated keys and their current names: (scope, deprecated key, current key).
DEPRECATED_KEY_RENAMES = [
    ("span", "http.method", "http.request.method"),
    ("span", "http.status_code", "http.response.status_code"),
    ("span", "db.statement", "db.query.text"),
    ("resource", "deployment.environment", "deployment.environment.name"),
]


def _apply(map_col: Column, rules: Column) -> Column:
    """Apply an ordered array of (source_key, target_key, operation) to a map:
    the target gets the source value unless it already holds a non-empty value;
    a move also removes the source key."""

    def step(m, r):
        src = m.getItem(r["source_key"])
        has_src = F.map_contains_key(m, r["source_key"])
        target_free = F.coalesce(m.getItem(r["target_key"]), F.lit("")) == ""
        copied = F.when(has_src & target_free, F.map_concat(F.map_filter(m, lambda k, v: k != r["target_key"]), F.create_map(r["target_key"], src))).otherwise(m)
        return F.when(r["operation"] == "move", F.map_filter(copied, lambda k, v: k != r["source_key"])).otherwise(copied)

    return F.aggregate(F.coalesce(rules, F.array().cast("array<struct<source_key:string,target_key:string,operation:string>>")), map_col, step)


def apply_attribute_mappings(spans: DataFrame, rules: DataFrame) -> DataFrame:
    """Rewrite span and resource attribute maps by each tenant's enabled rules.

    Rules are configuration (a handful per tenant), collected per tenant into
    an ordered array and broadcast to the span scan.
    """
    per_tenant = rules.groupBy("OrgId").agg(
        F.array_sort(F.collect_list(F.struct("scope", "source_key", "target_key", "operation"))).alias("r")
    ).select(
        "OrgId",
        F.transform(F.filter("r", lambda x: x["scope"] == "span"), lambda x: F.struct(x["source_key"].alias("source_key"), x["target_key"].alias("target_key"), x["operation"].alias("operation"))).alias("span_rules"),
        F.transform(F.filter("r", lambda x: x["scope"] == "resource"), lambda x: F.struct(x["source_key"].alias("source_key"), x["target_key"].alias("target_key"), x["operation"].alias("operation"))).alias("resource_rules"),
    )
    joined = spans.join(F.broadcast(per_tenant), "OrgId", "left")
    out = joined.withColumn("SpanAttributes", _apply(F.col("SpanAttributes"), F.col("span_rules"))).withColumn(
        "ResourceAttributes", _apply(F.col("ResourceAttributes"), F.col("resource_rules"))
    )
    return out.drop("span_rules", "resource_rules")


def rename_rules_from_data(spans: DataFrame) -> DataFrame:
    """Mapping rules derived from the spans: every tenant that still emits a
    deprecated key gets a rule moving it to its current name (copy for resource keys)."""
    parts = []
    for scope, old, new in DEPRECATED_KEY_RENAMES:
        col = "SpanAttributes" if scope == "span" else "ResourceAttributes"
        hits = spans.filter(F.map_contains_key(F.col(col), old)).select("OrgId").distinct()
        parts.append(
            hits.select(
                "OrgId", F.lit(scope).alias("scope"), F.lit(old).alias("source_key"), F.lit(new).alias("target_key"),
                F.lit("move" if scope == "span" else "copy").alias("operation"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def span_attribute_mapping(spark: SparkSession, source) -> DataFrame:
    """Spans with deprecated attribute keys mapped to their current names by
    tenant rules (derived from the data), existing targets kept."""
    spans = tables(spark, source).spans
    rules = rename_rules_from_data(spans)
    mapped = apply_attribute_mappings(spans, rules)
    return mapped.select("OrgId", "TraceId", "SpanId", "ServiceName", "SpanAttributes", "ResourceAttributes")


def trace_keep(trace_id: Column, keep_one_in: int) -> Column:
    """Consistent keep decision per trace: the low 56 bits of the trace id
    (W3C randomness) compared with the rejection threshold for 1-in-N. Spans
    without a trace id cannot be sampled by trace and stay."""
    randomness = F.conv(F.substring(trace_id, -14, 14), 16, 10).cast("decimal(20,0)")
    threshold = int((1 - 1.0 / keep_one_in) * (1 << 56))
    return (F.coalesce(trace_id, F.lit("")) == "") | F.coalesce(randomness >= F.lit(threshold), F.lit(True))


def trace_consistent_sampling(spark: SparkSession, source, keep_one_in: int = 4) -> DataFrame:
    """Whole traces kept 1 in N by trace id; each kept span carries its new
    sampling weight and threshold.

    A threshold already in the trace state was applied to the same trace id, so
    the stricter of the two holds. A ``SampleRate`` attribute comes from another
    draw and multiplies. Spans without a trace id stay as they are.
    """
    spans = tables(spark, source).spans
    kept = spans.filter(trace_keep(F.col("TraceId"), keep_one_in))
    th = format(int((1 - 1.0 / keep_one_in) * (1 << 56)), "014x").rstrip("0") or "0"
    state, before = F.col("TraceState"), C.threshold_rate()
    weight = F.coalesce(C.explicit_rate() * keep_one_in, F.greatest(before, F.lit(float(keep_one_in))))
    marked = (
        F.when(before >= keep_one_in, state)
        .when(before.isNotNull(), F.regexp_replace(state, "th:[0-9a-fA-F]{1,14}", f"th:{th}"))
        .when(state == "", F.lit(f"ot=th:{th}"))
        .when(state.rlike("(^|,)\\s*ot="), F.regexp_replace(state, "(^|,)(\\s*)ot=", f"$1$2ot=th:{th};"))
        .otherwise(F.concat(F.lit(f"ot=th:{th},"), state))
    )
    sampled = F.col("TraceId") != ""
    return kept.select(
        "OrgId", "TraceId", "SpanId", "ServiceName", "Timestamp",
        F.when(sampled, weight).otherwise(C.sample_rate()).alias("SampleRate"),
        F.when(sampled, marked).otherwise(state).alias("TraceState"),
    )
