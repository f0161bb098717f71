"""Remove passages of words that an earlier document already has: seed and extend.

Documents meet on winnowed anchors of a few words. Around each anchor that two
documents share, every window of the full length that holds the anchor is taken by
a hash of its words; the earliest document with an equal window counts as its
source. Windows that overlap or follow each other join into one repeated passage,
and its words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.llm.arrays import RangeHash, text_slices
from spanforge.llm.repeats import NO_ID, covered_items, items_of, keyed, list_of, shared_runs, with_open_runs, with_repeats

#: Words in an anchor.
SEED_WORDS = 3


def _extensions(rows: DataFrame, length: int) -> DataFrame:
    """``(window, doc, sig, start)``: the content hash of every window around the open anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig = (batch.column(i).to_numpy() for i in (0, 1))
            owner, entry = list_of(batch.column(3))
            for part in text_slices(batch.column(2)):
                values, borders, _ = items_of(part, "word")
                a, b = np.searchsorted(owner, [part.first, part.last])
                row, n = owner[a:b], entry["n"][a:b].astype(np.int64)
                start = np.repeat(entry["start"][a:b], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row = np.repeat(row, n)
                window = RangeHash(values).windows(length)[borders[row - part.first] + start]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (window.view(np.int64), doc[row], sig[row], start.astype(np.int32))], names=["window", "doc", "sig", "start"])

    return rows.select("doc", "sig", "text", "open").mapInArrow(run, "window long, doc long, sig int, start int")


def drop_repeated_passages(docs: DataFrame, length: int, with_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept_sha256, kept_text)`` of every row.

    Words are runs of anything but ASCII white space. A word is removed if it
    lies in a window of ``length`` words that also stands in a document with a
    smaller id, judged on the input. The kept words are joined by blanks;
    ``kept_sha256`` is their digest. Null and empty texts have no words. Rows
    without id count as later than all others; of rows with equal ids none is
    the earlier one.
    """
    rows = keyed(docs, id_col, text_col)
    runs = shared_runs(rows, "word", SEED_WORDS, length, within=False)
    placed = rows.repartition("doc", "sig")  # the texts move once, for both uses
    windows = _extensions(with_open_runs(placed, runs), length)
    first = windows.groupBy("window").agg(F.min("doc").alias("_first"))
    later = windows.join(first, "window").where("doc > _first").select("doc", "sig", "start", F.lit(1).alias("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy()
            owner, entry = list_of(batch.column(2))
            for part in text_slices(batch.column(1)):
                _, borders, words = items_of(part, "word")
                a, b = np.searchsorted(owner, [part.first, part.last])
                gone = covered_items(borders[owner[a:b] - part.first] + entry["start"][a:b], entry["n"][a:b], length, len(words))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[borders])
                kept = []
                for i in range(len(part)):
                    own = part.text(i).split()
                    if removed[i]:
                        own = [own[j] for j in np.flatnonzero(~gone[borders[i] : borders[i + 1]])]
                    kept.append(b" ".join(own))
                ids = pa.array(doc[part.first : part.last], mask=doc[part.first : part.last] == NO_ID)
                columns = {"id": ids, "n_words": pa.array(words.counts()), "n_removed": pa.array(removed), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept])}
                if with_text:
                    columns["kept_text"] = pa.array([k.decode("utf-8") for k in kept], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if with_text else "")
    return with_repeats(placed, runs, later).select("doc", "text", "repeats").mapInArrow(run, schema).withColumnRenamed("id", id_col)
