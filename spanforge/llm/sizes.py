"""Keep intermediate tables in the shared folder, and broadcast them only when they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.session import scratch_dir

#: Rows of a few numbers or short words that are sent to every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back: computed once, and safe if executors go."""
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hinted(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, to be broadcast in a join if it has at most ``most`` rows; else the join shuffles.

    ``df`` should be stored, as its rows are counted.
    """
    return F.broadcast(df) if df.count() <= most else df
