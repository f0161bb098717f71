"""Passages that several documents share, found from winnowed anchors.

A window is a fixed number of consecutive items of one text: words for passages
of prose, bytes for exact substrings. Every window picks an anchor from its own
content, so equal windows meet at the same anchor. Neighbouring windows mostly
pick the same one and form a run. Two steps follow:

1. Runs that are equal as a whole are settled at once: all but the earliest
   repeat it in full. Copies thus cost one comparison for many windows.
2. Runs that share an anchor but differ somewhere are open: which of their
   windows agree is for the caller to find out.

Both steps are grouped on content hashes, never on pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanforge.llm.arrays import Anchors, RangeHash, TextSlice, Words, content_hashes, text_slices, winnow, words_of
from spanforge.llm.sizes import stored
from spanforge.session import ship_package

#: Documents without an id come after all others.
NO_ID = (1 << 63) - 1


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, sig, text)``: an id that orders the rows, and a text hash that tells rows with equal ids apart."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("sig"), text.alias("text"))


def items_of(part: TextSlice, unit: str) -> tuple[np.ndarray, np.ndarray, Words | None]:
    """The items of a slice end to end, the borders of its texts among them, and the words if these are the items."""
    if unit == "byte":
        return part.data, part.offsets, None
    words = words_of(part)
    return content_hashes(part.data, words.starts, words.ends), words.first, words


def _anchor_rows(rows: DataFrame, unit: str, seed: int, length: int) -> DataFrame:
    """``(anchor, run, doc, sig, starts, n)``: each different run of a text, with all its places there.

    A text that repeats one word for pages thus gives a few rows, not thousands
    with the same anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig = (batch.column(i).to_numpy() for i in (0, 1))
            for part in text_slices(batch.column(2)):
                values, borders, _ = items_of(part, unit)
                found: Anchors = winnow(values, borders, seed, length)
                if not len(found.value):
                    continue
                row = np.searchsorted(borders, found.window, "right") - 1
                runs = RangeHash(values).of(found.window, found.window + found.count + length - 1)
                order = np.lexsort((found.window, runs, row))
                first = np.flatnonzero(np.append(True, (np.diff(row[order]) != 0) | (runs[order][1:] != runs[order][:-1])))
                starts = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), (found.window - borders[row])[order].astype(np.int32))
                at = order[first]
                owner = part.first + row[at]
                columns = [found.value[at].view(np.int64), runs[at].view(np.int64), doc[owner], sig[owner], starts, found.count[at].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["anchor", "run", "doc", "sig", "starts", "n"])

    return rows.mapInArrow(run, "anchor long, run long, doc long, sig int, starts array<int>, n int")


def shared_runs(rows: DataFrame, unit: str, seed: int, length: int, within: bool) -> DataFrame:
    """``(anchor, doc, sig, start, n, settled)``: the runs of ``n`` windows from item ``start`` that may repeat.

    ``rows`` come from :func:`keyed`. A settled run stands in full earlier: in a
    document with a smaller id or, if ``within``, also further up in its own.
    The others share their anchor with a run that differs from them.
    """
    ship_package(rows.sparkSession)
    anchors = _anchor_rows(rows, unit, seed, length)
    place = F.struct("doc", "sig", F.col("starts")[0]) if within else F.col("doc")
    at_anchor, in_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    marked = anchors.withColumns({
        "_later": place > F.min(place).over(in_run),
        "_varied": F.min("run").over(at_anchor) < F.max("run").over(at_anchor),
    })
    marked = marked.where(F.col("_later") | F.col("_varied") | (F.lit(within) & (F.size("starts") > 1)))
    spread = marked.select("anchor", "doc", "sig", "n", "_later", "_varied", F.posexplode("starts").alias("_nth", "start"))
    settled = F.col("_later") | (F.lit(within) & (F.col("_nth") > 0))
    return stored(spread.where(settled | F.col("_varied")).select("anchor", "doc", "sig", "start", "n", settled.alias("settled")), "runs")


def with_open_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` that have open runs, with these as the array ``open`` of ``(start, n, anchor)``."""
    by_doc = runs.where("not settled").groupBy("doc", "sig").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("open"))
    return rows.join(by_doc.hint("shuffle_hash"), ["doc", "sig"])


def with_repeats(rows: DataFrame, runs: DataFrame, found: DataFrame) -> DataFrame:
    """All ``rows`` with every repeated run of windows as the array ``repeats`` of ``(start, n)``.

    ``found(doc, sig, start, n)`` holds what the open runs came to.
    """
    settled = runs.where("settled").select("doc", "sig", "start", "n")
    by_doc = settled.union(found.select("doc", "sig", "start", "n")).groupBy("doc", "sig").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    return rows.join(by_doc.hint("shuffle_hash"), ["doc", "sig"], "left")


def list_of(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """A column of struct lists as the row of each entry, and the entries' fields."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = column.flatten()
    fields = {entries.type.field(i).name: entries.field(i).to_numpy(zero_copy_only=False) for i in range(entries.type.num_fields)}
    return np.repeat(np.arange(len(column)), lengths), fields


def covered_items(starts: np.ndarray, counts: np.ndarray, length: int, n_items: int) -> np.ndarray:
    """Which items lie in a window, for runs of ``counts`` windows of ``length`` items."""
    edge = np.zeros(n_items + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + counts + length - 1, -1)
    return np.cumsum(edge[:-1]) > 0
