"""Top-k helpers over already aggregated rows.

``row_number() <= k`` over a window is planned by Spark as a per-partition
group limit before the shuffle, so a key with many candidate rows only ships
``k`` rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int | None, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows per ``keys`` by ``order`` (all when k is None)."""
    if k is None and rank_col is None:
        return df
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("__rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    return ranked.drop("__rank")


def top_k_global(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Global top-k: a single TakeOrdered (each partition keeps k rows)."""
    if k is None:
        return df
    return df.orderBy(*order).limit(k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "Rank", partitions: int | None = None) -> DataFrame:
    """1-based position of every row under a total order, without a
    single-partition window: a range repartition on the order, a row number
    inside each range, and each range's offset from the counts of the ranges
    before it (one small aggregate, broadcast back)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id())
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
    return out.withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("long")).drop("__pid", "__local", "__offset")


def literal_rows(spark, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small DataFrame of literal rows built on the JVM side (no Python worker)."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append every column of a one-row aggregate to each row of ``df``.

    Each value becomes an uncorrelated scalar subquery: it is computed once
    (Spark merges subqueries over the same plan) and no join is planned.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def with_each_literal(df: DataFrame, rows: list[tuple], names: list[str]) -> DataFrame:
    """Repeat each row of ``df`` once per literal row (a fixed, parameter-sized
    list), as a generator inside the same stage rather than a join."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return df.select("*", F.inline(F.array(*structs)))


def smallest_values(df: DataFrame, keys: list[str], value: str, k: int, out: str) -> DataFrame:
    """The ``k`` smallest distinct ``value`` per ``keys`` as a sorted array."""
    distinct = df.select(*keys, value).distinct()
    kept = top_k_per_group(distinct, keys, [F.col(value).asc()], k)
    return kept.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(out))


def keep_keys(df: DataFrame, chosen: DataFrame, on: list[str]) -> DataFrame:
    """Semi-join ``df`` to a small, size-bounded set of chosen keys (broadcast)."""
    return df.join(F.broadcast(chosen.select(*on)), on=on, how="left_semi")
