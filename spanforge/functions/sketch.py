"""Mergeable quantile state with bounded rank error, for weighted rows.

The state is an array of ``struct<v double, w double>`` sorted by value: ``w``
rows, by weight, lie at or near ``v``. It is built from evenly spaced quantiles
of the rows, so what is bounded is the rank of an answer and not its value;
latencies may lie as close together as they like. States of several keys, hours
or minutes merge by pooling their entries and thinning them out to evenly spaced
weights again, which adds at most half a step of ``1 / POINTS`` each time.

Spark's quantile sketch counts every row once. Spans stand for as many requests
as their sampling weight says, so rows are first grouped by weight, of which a
service has few, and each group brings its entries with its own weight.

:func:`exact_quantile` gives exact values in two passes where no state is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Entries of a full state; the rank of an answer is off by half a step per merge.
POINTS = 200
#: Inverse rank error of the quantiles that a state is built from.
ACCURACY = 2000
#: Weights this close to each other, as a ratio, are averaged.
SAME_WEIGHT = 1.005

HIST_TYPE = "array<struct<v:double,w:double>>"

GAMMA = 1.001
_LOG_GAMMA = math.log(GAMMA)
_ZERO_BUCKET = -(2**31) + 1


def value_bucket(value: Column) -> Column:
    """Log bucket of a value; values <= 0 share the lowest bucket."""
    return (
        F.when(value <= 0, F.lit(_ZERO_BUCKET))
        .otherwise(F.floor(F.log(value.cast("double")) / F.lit(_LOG_GAMMA)))
        .cast("int")
    )


_MERGE = {"sum": F.sum, "min": F.min, "max": F.max, "any": F.first}


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _entries(points: Column, weight: Column) -> Column:
    """The state of rows of total ``weight`` with the sorted quantiles ``points``; equal ones share an entry."""

    def runs(p: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: F.coalesce(F.get(p, i) < F.get(p, i + 1), F.lit(True)))
        return _named(ends, lambda e: F.transform(e, lambda i, j: F.struct(F.get(p, i).alias("v"), ((i - F.coalesce(F.get(e, j - 1), F.lit(-1))) * weight / POINTS).alias("w"))))

    return F.coalesce(_named(points, runs), F.array()).cast(HIST_TYPE)


def _thinned(entries: Column) -> Column:
    """A state with at most :data:`POINTS` entries from any number of them."""
    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("steps"), F.array().cast(HIST_TYPE).alias("out"))

    def thin(every: Column, total: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            now = state["sum"] + x["w"]
            steps = F.floor(now * POINTS / total + 0.5).cast("int")
            entry = F.struct(x["v"].alias("v"), ((steps - state["steps"]) * total / POINTS).alias("w"))
            out = F.when(steps > state["steps"], F.concat(state["out"], F.array(entry))).otherwise(state["out"])
            return F.struct(now.alias("sum"), steps.alias("steps"), out.alias("out"))

        return F.aggregate(every, zero, step, lambda state: state["out"])

    def weigh(every: Column) -> Column:
        total = F.aggregate(every, F.lit(0.0), lambda s, x: s + x["w"])
        return F.when(F.size(every) <= POINTS, every).otherwise(_named(total, lambda t: thin(every, t)))

    return _named(F.array_sort(entries), weigh)


def histogram_agg(
    df: DataFrame,
    keys: list[str],
    value: Column,
    weight: Column | None = None,
    partials: dict[str, tuple[Column, str]] | None = None,
    hist_name: str = "hist",
) -> DataFrame:
    """Group ``df`` by ``keys`` with a quantile state of ``value``.

    ``partials`` maps an output name to ``(aggregate, merge)`` where the
    aggregate is decomposable and ``merge`` is one of sum, min, max, any; these
    are computed in the same scan. All aggregation starts before the shuffle, so
    a hot key never sends its rows to one task.
    """
    partials = partials or {}
    aggregates = [agg.alias(name) for name, (agg, _) in partials.items()]
    points = F.percentile_approx(value.cast("double"), [(i + 0.5) / POINTS for i in range(POINTS)], ACCURACY)
    if weight is None:
        found = df.groupBy(*keys).agg(points.alias("__points"), F.count(value).cast("double").alias("__weight"), *aggregates)
        return found.select(*keys, *partials, _entries(F.col("__points"), F.col("__weight")).alias(hist_name))
    group = F.round(F.log(weight.cast("double")) / math.log(SAME_WEIGHT)).cast("int")
    alike = df.withColumn("__group", group).groupBy(*keys, "__group").agg(points.alias("__points"), F.sum(F.when(value.isNotNull(), weight)).alias("__weight"), *aggregates)
    states = alike.select(*keys, *partials, _entries(F.col("__points"), F.col("__weight")).alias(hist_name))
    return merge_histograms(states, keys, hist_name, {name: merge for name, (_, merge) in partials.items()})


def merge_histograms(
    df: DataFrame,
    keys: list[str],
    hist_col: str = "hist",
    partials: dict[str, str] | None = None,
) -> DataFrame:
    """Re-aggregate rows that carry a quantile state to coarser ``keys``.

    ``partials`` maps a column to its merge (sum, min, max, any).
    """
    partials = partials or {}
    merged = df.groupBy(*keys).agg(*[_MERGE[m](c).alias(c) for c, m in partials.items()], F.flatten(F.collect_list(hist_col)).alias(hist_col))
    return merged.withColumn(hist_col, _thinned(F.col(hist_col)))


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, out: str) -> DataFrame:
    """Exact nearest-rank quantile (the ceil(q * n)-th smallest value) per ``keys``.

    Pass one counts rows per (keys, log bucket) -- a partial aggregate, so a
    hot key never sends its rows to one task -- and finds the bucket holding
    the target rank with a running sum over the (bounded) buckets of each key.
    Pass two keeps only the rows of that one bucket per key and ranks them, so
    the only sort is over a 0.1 % wide slice of each key's values.
    """
    rows = df.select(*keys, F.col(value).alias("__v")).withColumn("__b", value_bucket(F.col("__v")))
    counts = rows.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy("__b")
    cum = counts.withColumn("__cum", F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "__total", F.sum("__n").over(Window.partitionBy(*keys))
    )
    rank = F.greatest(F.ceil(F.lit(float(q)) * F.col("__total")), F.lit(1))
    target = cum.filter((F.col("__cum") >= rank) & (F.col("__cum") - F.col("__n") < rank)).select(
        *keys, "__b", (rank - (F.col("__cum") - F.col("__n"))).alias("__k")
    )
    slice_rows = rows.join(target, [*keys, "__b"])
    ranked = slice_rows.withColumn("__r", F.row_number().over(Window.partitionBy(*keys).orderBy("__v")))
    return ranked.filter(F.col("__r") == F.col("__k")).select(*keys, F.col("__v").alias(out))


def interpolated_quantile(df: DataFrame, keys: list[str], value: str, q: float, out: str) -> DataFrame:
    """Exact quantile per ``keys``, on the line between the two values next to its place.

    Rows are counted per log bucket first, as in :func:`exact_quantile`. The one
    or two buckets that hold the neighbours are then counted by value, so that
    many equal values of a hot key come down to one row before they are ordered.
    Null values do not count.
    """
    rows = df.select(*keys, F.col(value).alias("__v")).where("__v is not null").withColumn("__b", value_bucket(F.col("__v")))
    counts = rows.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*keys)
    counts = counts.select("*", (F.sum("__n").over(group.orderBy("__b")) - F.col("__n")).alias("__before"), F.sum("__n").over(group).alias("__total"))
    place = (F.col("__total") - 1) * F.lit(float(q))
    low, high = F.floor(place) + 1, F.ceil(place) + 1
    near = counts.where((F.col("__before") < high) & (F.col("__before") + F.col("__n") >= low)).select(
        *keys, "__b", "__before", low.alias("__low"), high.alias("__high"), (place - F.floor(place)).alias("__part")
    )
    values = rows.join(near, [*keys, "__b"]).groupBy(*keys, "__b", "__before", "__low", "__high", "__part", "__v").agg(F.count(F.lit(1)).alias("__n"))
    reached = values.withColumn("__to", F.col("__before") + F.sum("__n").over(Window.partitionBy(*keys, "__b").orderBy("__v")))
    ends = reached.groupBy(*keys, "__part").agg(
        F.min(F.when(F.col("__to") >= F.col("__low"), F.col("__v"))).alias("__from"), F.min(F.when(F.col("__to") >= F.col("__high"), F.col("__v"))).alias("__next")
    )
    return ends.select(*keys, (F.col("__from") + (F.col("__next") - F.col("__from")) * F.col("__part")).alias(out))


def hist_quantile(q: float, hist_col: str = "hist") -> Column:
    """Value at quantile ``q`` of a sorted state column (null for an empty state)."""
    init = F.struct(F.lit(0.0).alias("c"), F.lit(None).cast("double").alias("v"))

    def find(h: Column) -> Column:
        total = F.aggregate(h, F.lit(0.0), lambda acc, x: acc + x["w"])
        # Weights are sums of fractions: a rank that is met exactly must not be missed by rounding.
        return _named(total * q * (1 - 1e-9), lambda target: F.aggregate(h, init, lambda acc, x: F.struct(
            (acc["c"] + x["w"]).alias("c"),
            F.when(acc["v"].isNull() & ((acc["c"] + x["w"]) >= target), x["v"]).otherwise(acc["v"]).alias("v"),
        ), lambda acc: acc["v"]))

    h = F.col(hist_col)
    return F.when(F.size(h) > 0, F.coalesce(_named(h, find), F.try_element_at(h, F.lit(-1))["v"]))
