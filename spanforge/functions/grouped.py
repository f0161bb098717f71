"""Run a Python function on each group of rows without one Python call per group.

Rows are hash-partitioned on the group keys and sorted inside each partition,
then streamed through ``mapInPandas``. Each Arrow batch is cut at group
borders; the group at the end of a batch may continue in the next batch, so it
is held back and joined to it. Memory holds one batch plus one group, and a
group is only ever as large as its own rows.

A pandas frame for each group costs far more than the work on a few rows. Where
groups are many and small, ``plain`` functions take and return bare values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ..session import ship_package


def applied(pdf: pd.DataFrame, cuts: np.ndarray, fn: Callable, names: list[str] | None) -> pd.DataFrame:
    """What ``fn`` returns for the groups between ``cuts``; with ``names``, it works on arrays and returns tuples."""
    groups = zip(cuts[:-1], cuts[1:])
    if names is None:
        return pd.concat([fn(pdf.iloc[a:b]) for a, b in groups], ignore_index=True)
    columns = {c: pdf[c].to_numpy() for c in pdf}
    return pd.DataFrame([row for a, b in groups for row in fn({c: v[a:b] for c, v in columns.items()})], columns=names)


def sorted_group_batches(batches: Iterator[pd.DataFrame], keys: list[str], fn: Callable, names: list[str] | None = None) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body over rows clustered and sorted by ``keys``."""
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        change = np.zeros(len(pdf), dtype=bool)
        change[0] = True
        for k in keys:
            col = pdf[k].to_numpy()
            change[1:] |= col[1:] != col[:-1]
        starts = np.flatnonzero(change)
        carry = pdf.iloc[starts[-1]:].reset_index(drop=True)
        if len(starts) > 1:
            yield applied(pdf, starts, fn, names)
    if carry is not None and not carry.empty:
        yield applied(carry, np.array([0, len(carry)]), fn, names)


def per_group(df: DataFrame, keys: list[str], fn: Callable, schema: str, order: list[Column] | None = None, plain: bool = False) -> DataFrame:
    """``fn`` applied to every group of ``keys`` (rows inside a group in ``order``).

    It maps a pandas frame to another one. If ``plain``, it gets the group's
    columns as arrays by name instead, and returns its rows as tuples.
    """
    ship_package(df.sparkSession)
    clustered = df.repartition(*keys).sortWithinPartitions(*keys, *(order or []))
    names = StructType.fromDDL(schema).names if plain else None
    return clustered.mapInPandas(lambda batches: sorted_group_batches(batches, keys, fn, names), schema)
