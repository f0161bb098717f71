"""Facet counts: how many rows carry each value of several dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def facet_counts(rows: DataFrame, facets: dict[str, Column]) -> DataFrame:
    """Rows per tenant, facet and value in one pass; missing and empty values give no row."""
    values = F.array(*[F.struct(F.lit(name).alias("FacetType"), value.alias("Value")) for name, value in facets.items()])
    found = rows.select("OrgId", F.inline(values)).filter(F.col("Value") != "")
    return found.groupBy("OrgId", "FacetType", "Value").agg(F.count(F.lit(1)).alias("Count"))
