"""A uniform random shuffle into shards of exact size.

Rows stay where they are read while an exact plan is drawn: a matrix that says
how many rows each source partition sends to each shard. For a uniform shuffle
this matrix follows a multivariate hypergeometric law whose row sums are the
partition sizes and whose column sums are the shard sizes. Each partition then
permutes its rows and deals them out by its matrix row, and each shard permutes
what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanforge.session import cut_lineage

#: Source partitions beyond this number share rows of the matrix.
MATRIX_ROWS = 1024
#: Rows of a shard that are put in order together.
RUN_ROWS = 1 << 20


def communication_matrix(sources: list[int], shards: list[int], seed: int) -> np.ndarray:
    """How many rows each source sends to each shard, for a uniform shuffle."""
    rng = np.random.Generator(np.random.PCG64(seed))
    left = np.array(shards, np.int64)
    matrix = np.zeros((len(sources), len(shards)), np.int64)
    for i, size in enumerate(sources):
        rest = int(left.sum())
        for j in range(len(shards)):
            if size == 0:
                break
            take = _hypergeometric(rng, int(left[j]), rest - int(left[j]), size)
            matrix[i, j] = take
            rest -= int(left[j])
            size -= take
        left -= matrix[i]
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` of all. The generator takes up to 10**9 of either; larger
    numbers follow the normal law with the same mean and variance, which is then as close."""
    if good < 10**9 and bad < 10**9:
        return int(rng.hypergeometric(good, bad, draws)) if good + bad else 0
    total = good + bad
    share = good / total
    spread = (draws * share * (1 - share) * (total - draws) / (total - 1)) ** 0.5
    return min(max(round(rng.normal(draws * share, spread)), draws - bad, 0), good, draws)


def shuffle_to_shards(rows: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """``rows`` with ``shard`` from 0 and ``slot``, its place in the shard from 0.

    Shard sizes differ by one row at most. Every arrangement is equally likely,
    whatever the order, repeats or nulls of the input. Columns named ``shard``
    or ``slot`` are replaced. Pass only the columns that should move with a row:
    they are written to the checkpoint folder once, which fixes the draw if a
    task has to run again.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    source = (F.spark_partition_id() % MATRIX_ROWS).alias("_source")
    held = cut_lineage(rows.select(*columns, source, F.rand(seed).alias("_leave"), F.rand(seed + 1).alias("_arrive")))
    sizes = {r["_source"]: r["n"] for r in held.groupBy("_source").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    shards = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    sources = sorted(sizes)
    upto = np.cumsum(communication_matrix([sizes[s] for s in sources], shards, seed), axis=1)
    # At most MATRIX_ROWS x n_shards numbers: for each source, the local ranks at which the next shard begins.
    plan = held.sparkSession.createDataFrame([(s, [int(x) for x in upto[i]]) for i, s in enumerate(sources)], "_source int, _upto array<long>")

    # Ranks are counted in runs of random keys, so that no task orders a whole source or shard.
    runs = max(1, -(-max([*sizes.values(), *shards], default=0) // RUN_ROWS))
    left = _ranked(held, "_source", "_leave", runs, "_rank").join(F.broadcast(plan), "_source")
    dealt = left.withColumn("shard", F.size(F.filter("_upto", lambda x: x <= F.col("_rank"))))
    placed = _ranked(dealt, "shard", "_arrive", runs, "slot")
    return placed.select(*columns, "shard", "slot")


def _ranked(rows: DataFrame, group: str, key: str, runs: int, name: str) -> DataFrame:
    """The rank of each row in its group, from 0, by the random ``key``."""
    rows = rows.withColumn("_run", F.floor(F.col(key) * runs).cast("int"))
    rank = F.row_number().over(Window.partitionBy(group, "_run").orderBy(key)).cast("long") - 1
    if runs == 1:
        return rows.withColumn(name, rank)
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_run").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return rows.join(starts.drop("_n"), [group, "_run"]).withColumn(name, rank + F.col("_before")).drop("_before")
