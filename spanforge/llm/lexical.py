"""Ranked search: the documents that fit each item best, by rare terms they share with it.

Only terms of the items can add to a score, so each document is reduced to its
bag: how often it holds each of these terms, and a factor for its length. Many
documents then have the same bag. Equal bags form a class, which is scored once
for all its members; the best classes are expanded by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from spanforge.llm.arrays import LOWER, TextSlice, content_hashes, text_slices, words_of
from spanforge.llm.sizes import stored
from spanforge.session import ship_package

#: Bytes that belong to no term: ASCII other than letters and digits.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Bytes of item texts that are searched in one pass over the documents.
ITEMS_AT_ONCE = 1 << 20
#: Cells of the matrix of bags and terms that a task fills at once.
CELLS = 1 << 22
#: Whole numbers below this are exact as doubles.
EXACT = 1 << 53


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and where the terms of each text begin."""
    data = LOWER[part.data]
    words = words_of(part, _BETWEEN)
    return content_hashes(data, words.starts, words.ends), words.first


def term_counts(texts: DataFrame) -> DataFrame:
    """``n``: the number of terms of each text, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"n": np.diff(words_of(part, _BETWEEN).first)})

    return texts.mapInArrow(run, "n long")


class ItemTerms:
    """The distinct terms of a block of items, and how often each item holds each of them."""

    def __init__(self, items: list[Row]):
        texts = pa.array([r.text for r in items], pa.string())
        found = [_terms(part) for part in text_slices(texts)]
        hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
        lengths = np.concatenate([np.diff(f) for _, f in found]) if found else np.zeros(0, np.int64)
        self.terms, which = np.unique(hashes, return_inverse=True)
        self.counts = np.zeros((len(self.terms), len(items)))
        np.add.at(self.counts, (which, np.repeat(np.arange(len(items)), lengths)), 1)


def bags(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(id, n, bag)`` of the rows of ``docs(id, text)`` that hold any of ``terms``.

    ``bag`` lists the positions in ``terms`` and, after them, the occurrences,
    all as unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, first = _terms(part)
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = np.flatnonzero(terms[at] == hashes)
                owner = np.searchsorted(first, known, "right") - 1
                cells, times = np.unique(owner * len(terms) + at[known], return_counts=True)
                owner, cells = cells // len(terms), (cells % len(terms)).astype("<u4")
                borders = np.searchsorted(owner, np.arange(len(part) + 1))
                times = times.astype("<u4")
                some = np.flatnonzero(np.diff(borders))
                found = [cells[a:b].tobytes() + times[a:b].tobytes() for a, b in zip(borders[some].tolist(), borders[some + 1].tolist())]
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).take(pa.array(part.first + some)), "n": np.diff(first)[some], "bag": pa.array(found, pa.binary())})

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, bag binary")


def document_frequencies(found: DataFrame, n_terms: int) -> np.ndarray:
    """In how many bags each term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            cells = [np.frombuffer(b, "<u4", len(b) // 8) for b in batch.column(0).to_pylist()]
            if cells:
                total += np.bincount(np.concatenate(cells), minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": some, "df": total[some]})

    out = np.zeros(n_terms, np.int64)
    for term, df in found.select("bag").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


def bag_classes(found: DataFrame, most: int) -> DataFrame:
    """``(m, bag, ids)``: each different bag with its ``most`` smallest ids; no other member can be among the best.

    Rows are grouped by hash, and the grouping compares the bags themselves.
    """
    place = F.struct(F.col("id").isNull().alias("none"), "id")
    turn = F.row_number().over(Window.partitionBy("m", "bag").orderBy("id_place"))
    first = found.select("m", "bag", place.alias("id_place")).withColumn("turn", turn).where(F.col("turn") <= most)
    return first.groupBy("m", "bag").agg(F.sort_array(F.collect_list("id_place")).alias("ids"))


def _best_classes(classes: DataFrame, counts: np.ndarray, weights: np.ndarray, most: int) -> DataFrame:
    """``(item, score, ids)``: all classes that can be among the ``most`` best of an item."""
    n_terms, n_items = counts.shape
    # The largest possible score decides whether doubles add up exactly.
    exact = float((counts * weights[:, None]).sum(0).max(initial=0)) * 1_000_000 < EXACT
    table = counts if exact else counts.astype(np.int64)
    rows_at_once = max(1, CELLS // max(n_terms, n_items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enough = np.zeros(n_items, np.int64)
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                part = batch.slice(at, rows_at_once)
                lists = [np.frombuffer(b, "<u4") for b in part.column(1).to_pylist()]
                half = np.array([len(x) // 2 for x in lists])
                row = np.repeat(np.arange(len(lists)), half)
                term = np.concatenate([x[: len(x) // 2] for x in lists])
                tf = np.concatenate([x[len(x) // 2 :] for x in lists]).astype(np.int64)
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * part.column(0).to_numpy()[row]))
                cells = np.zeros((len(lists), n_terms), table.dtype)
                cells[row, term] = gain
                scores = (cells @ table).astype(np.int64)
                best = np.argsort(-scores, axis=0, kind="stable")[:most]
                item = np.broadcast_to(np.arange(n_items), best.shape)
                score = scores[best, item]
                good = (score > 0) & (score >= enough)
                if len(best) == most:
                    enough = np.maximum(enough, score[-1])
                yield pa.RecordBatch.from_pydict({"item": item[good], "score": score[good], "ids": part.column(2).take(pa.array(best[good]))})

    ids = classes.schema["ids"].dataType.simpleString()
    return classes.sortWithinPartitions("ids").mapInArrow(run, f"item long, score long, ids {ids}")


def _item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """All items in blocks of about ``ITEMS_AT_ONCE`` bytes, one after the other."""
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // ITEMS_AT_ONCE)
    for number in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()


def search(docs: DataFrame, items: DataFrame, most: int, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``most`` documents with the highest score above 0 for each item.

    Terms are runs of ASCII letters and digits and of any other characters
    beyond ASCII, with A-Z in lower case. With N documents that hold a term, of L
    terms in all, a term that stands in df documents weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms that holds it
    tf times gains ``weight * (10^9 tf div (1000 tf + 8m))``, where
    ``m = 25 + (75 n N) div L``; terms that an item repeats count as often.
    Equal scores are ranked by ascending id, null ids last. Null and empty texts
    find nothing and are not found. Repeated rows are ranked each for itself.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    queries = items.select(F.col(item_col).alias("item_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n_docs, n_terms = term_counts(rows.select("text")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    item_type, id_type = (t.schema[0].dataType.simpleString() for t in (queries, rows))
    schema = f"`{item_col}` {item_type}, rank int, `{id_col}` {id_type}, score long"
    out = spark.createDataFrame([], schema)
    for block in _item_blocks(queries):
        asked = ItemTerms(block)
        if not n_terms or not len(asked.terms):
            continue
        length = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L")
        found = stored(bags(rows, asked.terms).select("id", length.alias("m"), "bag"), "search-bags")
        df = document_frequencies(found, len(asked.terms))
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        best = _best_classes(bag_classes(found, most), asked.counts, weights, most)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "place")
        ranked = best.select("item", "score", F.explode("ids").alias("place")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item long, item_id {item_type}")
        out = out.union(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "place.id", "score"))
    return out
