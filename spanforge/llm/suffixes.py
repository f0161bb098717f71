"""Remove bytes that repeat an earlier string, by suffix arrays over shards of the corpus.

Only stretches of text whose winnowed anchor also occurs elsewhere can hold a
repeat. They are dealt into shards by anchor, so that equal strings meet in one
shard, and each shard gets a suffix array of its own, built by induced sorting:

1. suffixes are classified as smaller (S) or larger (L) than the one after them;
2. the substrings between leftmost S suffixes are sorted and named, and the order
   of these suffixes follows from the sequence of their names;
3. all others are induced from them in two passes over the buckets of first
   characters, each bucket taken as a whole.

An anchor with more surroundings than fit a shard is replaced by longer ones,
chosen from the same windows.

The permuted common-prefix array then tells which neighbours share a string of
the full length, and the earliest place of each such string stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanforge.llm.arrays import RangeHash, text_slices, winnow
from spanforge.llm.repeats import NO_ID, covered_items, keyed, list_of, shared_runs, with_open_runs, with_repeats
from spanforge.llm.sizes import BROADCAST_ROWS, hinted, stored

#: Bytes in an anchor.
SEED_BYTES = 32
#: Bytes of a shard that are sorted together. A group with one anchor is never
#: cut; one with more bytes is dealt out anew by longer anchors.
SHARD_BYTES = 1 << 20


def _place(table: np.ndarray, heads: np.ndarray, chars: np.ndarray, items: np.ndarray, step: int) -> None:
    """Put ``items`` into the buckets of their characters, in order, from ``heads`` on in steps of 1 or -1."""
    order = np.argsort(chars, kind="stable")
    sorted_chars = chars[order]
    counts = np.bincount(sorted_chars, minlength=len(heads))
    nth = np.arange(len(order)) - (np.cumsum(counts) - counts)[sorted_chars]
    table[heads[sorted_chars] + step * nth] = items[order]
    heads += step * counts


def _induce(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the leftmost S suffixes."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    table = np.full(len(text), -1, np.int64)
    own = np.bincount(text[leftmost], minlength=len(sizes))
    _place(table, ends - own, text[leftmost], leftmost, 1)

    def before(items: np.ndarray, want_s: bool) -> np.ndarray:
        items = items[items > 0] - 1
        return items[is_s[items] == want_s]

    heads = starts.copy()
    for c in range(len(sizes)):
        at = starts[c]
        while at < heads[c]:  # a run of one character adds to its own bucket
            found, at = before(table[at : heads[c]], False), heads[c]
            _place(table, heads, text[found], found, 1)
        found = before(table[ends[c] - own[c] : ends[c]], False)
        _place(table, heads, text[found], found, 1)
    tails = ends - 1
    for c in range(len(sizes) - 1, -1, -1):
        at = ends[c] - 1
        while at > tails[c]:
            found, at = before(table[tails[c] + 1 : at + 1][::-1], True), tails[c]
            _place(table, tails, text[found], found, -1)
        found = before(table[starts[c] : heads[c]][::-1], True)
        _place(table, tails, text[found], found, -1)
    table[0] = len(text) - 1  # the end mark follows no suffix
    return table


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a sequence of names, comparing 1, 2, 4, ... names at a time."""
    rank, span = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-span] = rank[span:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        changed = np.append(False, key[order][1:] != key[order][:-1])
        rank[order] = np.cumsum(changed)
        span *= 2
        if span >= len(rank) or rank[order[-1]] == len(rank) - 1:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``text``, an array that ends with its only 0.

    The character 1 separates strings and counts as a different one each time.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int64)))
    # A suffix takes the type of the next place at which the characters differ.
    nearest = np.where(step != 0, np.arange(n - 1), n - 1)
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]
    is_s = np.append(np.append(step, -1)[nearest] > 0, True)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    table = _induce(text, is_s, leftmost)
    chosen = np.zeros(n, bool)
    chosen[leftmost] = True
    by_substring = table[chosen[table]]
    # Equal substrings, the next leftmost S suffix included, get equal names.
    end = np.zeros(n, np.int64)
    end[leftmost] = np.append(leftmost[1:] + 1, n)
    content = RangeHash(text).of(by_substring, end[by_substring])
    new = np.append(False, content[1:] != content[:-1]) | (text[by_substring] == 1)
    new[0] = False
    name = np.zeros(n, np.int64)
    name[by_substring] = np.cumsum(new)
    return _induce(text, is_s, leftmost[_order_of_names(name[leftmost])])


def common_prefixes(text: np.ndarray, table: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each place of ``text``, the prefix its suffix shares with the one before it in ``table``.

    ``room`` says how far each place is from its separator. If the characters
    before both suffixes agree, the value is one less than at the place before;
    only the others are compared.
    """
    n = len(text)
    partner = np.zeros(n, np.int64)
    partner[table[1:]] = table[:-1]
    partner[table[0]] = table[0]
    i = np.arange(n)
    fresh = (text[i - 1] != text[partner - 1]) | (text[i - 1] <= 1) | (i == 0) | (partner == 0)
    at = np.flatnonzero(fresh)
    other, most = partner[at], np.minimum(room[at], room[partner[at]])
    hashes = RangeHash(text)
    shared = np.zeros(len(at), np.int64)
    step = 1 << int(max(most.max(initial=0), 1)).bit_length()
    while step:
        more = np.flatnonzero(shared + step <= most)
        a, b, size = at[more], other[more], shared[more] + step
        shared[more[hashes.of(a, a + size) == hashes.of(b, b + size)]] += step
        step //= 2
    last = np.maximum.accumulate(np.where(fresh, i, 0))
    value = np.zeros(n, np.int64)
    value[at] = shared
    return np.maximum(value[last] - (i - last), 0)


def repeated_windows(strings: list[np.ndarray], doc: np.ndarray, sig: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that also stand at an earlier place, as runs (string, first window, windows).

    ``doc``, ``sig`` and ``start`` place each string; places are ordered by the three.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    text = np.ones(int(sizes.sum()) + len(strings) + 1, np.uint16)
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes  # a separator stands before each string
    owner = np.repeat(np.arange(len(strings)), sizes)
    places = np.arange(len(owner)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    text[places] = np.concatenate(strings).astype(np.uint16) + 2
    text[-1] = 0
    room = np.zeros(len(text), np.int64)
    room[places] = ends[owner] - places
    table = suffix_array(text)
    group = np.cumsum(common_prefixes(text, table, room)[table] < length)
    window = room[table] >= length
    at, group = table[window], group[window]
    row = np.searchsorted(begins, at, "right") - 1
    where = start[row] + at - begins[row]
    order = np.lexsort((where, sig[row], doc[row], group))
    keys = [group[order], doc[row][order], sig[row][order], where[order]]
    first = np.append(True, keys[0][1:] != keys[0][:-1])
    head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    later = np.zeros(len(order), bool)
    for key in keys[1:]:
        later |= key != key[head]
    flags = np.zeros(len(text) + 1, np.int8)
    flags[at[order][later]] = 1
    edges = np.diff(flags, prepend=0)
    a, b = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    row = np.searchsorted(begins, a, "right") - 1
    return row, start[row] + a - begins[row], b - a


def _contexts(rows: DataFrame, length: int) -> DataFrame:
    """``(anchor, doc, sig, start, bytes)`` of every open run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig = (batch.column(i).to_numpy() for i in (0, 1))
            owner, entry = list_of(batch.column(3))
            for part in text_slices(batch.column(2)):
                a, b = np.searchsorted(owner, [part.first, part.last])
                row, begin = owner[a:b], entry["start"][a:b]
                first = part.offsets[row - part.first] + begin
                data, last = part.data.tobytes(), first + entry["n"][a:b] + length - 1
                strings = [data[x:y] for x, y in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(entry["anchor"][a:b]), pa.array(doc[row]), pa.array(sig[row]), pa.array(begin), pa.array(strings, pa.binary())], names=["anchor", "doc", "sig", "start", "bytes"])

    return rows.select("doc", "sig", "text", "open").mapInArrow(run, "anchor long, doc long, sig int, start int, bytes binary")


def _repeats_in_shards(contexts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            shard = pa.Table.from_batches(held).combine_chunks()
            doc, sig, start = (shard.column(c).to_numpy() for c in ("doc", "sig", "start"))
            strings = [np.frombuffer(s, np.uint8) for s in shard.column("bytes").to_pylist()]
            row, first, n = repeated_windows(strings, doc, sig, start, length)
            return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(sig[row]), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32))], names=["doc", "sig", "start", "n"])

        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch.column(0).to_numpy()
            sizes = np.append(0, np.cumsum(pc.binary_length(batch.column(4)).to_numpy().astype(np.int64)))
            edges = np.flatnonzero(np.append(anchor[0] != last, anchor[1:] != anchor[:-1]))
            cut, last = 0, anchor[-1]
            for edge in edges.tolist():  # a shard may end where the anchor changes
                if size + sizes[edge] - sizes[cut] >= SHARD_BYTES:
                    yield solve([*held, batch.slice(cut, edge - cut)])
                    held, size, cut = [], 0, edge
            held.append(batch.slice(cut))
            size += int(sizes[-1] - sizes[cut])
        if held:
            yield solve(held)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc long, sig int, start int, n int")


def _anchored(contexts: DataFrame, seed: int, length: int, only: np.ndarray | None = None) -> DataFrame:
    """The windows of ``contexts`` as runs with anchors of ``seed`` bytes; with ``only``, those at these anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig, start = (batch.column(i).to_numpy() for i in (1, 2, 3))
            for part in text_slices(batch.column(4)):
                found = winnow(part.data, part.offsets, seed, length)
                anchor, window, count = found.value.view(np.int64), found.window, found.count
                if only is not None:
                    wanted = np.isin(anchor, only)
                    anchor, window, count = anchor[wanted], window[wanted], count[wanted]
                row = np.searchsorted(part.offsets, window, "right") - 1
                data, last = part.data.tobytes(), window + count + length - 1
                strings = [data[x:y] for x, y in zip(window.tolist(), last.tolist())]
                owner, begin = part.first + row, window - part.offsets[row]
                columns = [anchor, doc[owner], sig[owner], (start[owner] + begin).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(strings, pa.binary())], names=["anchor", "doc", "sig", "start", "bytes"])

    return contexts.mapInArrow(run, "anchor long, doc long, sig int, start int, bytes binary")


def _contexts_at(rows: DataFrame, placed: DataFrame, runs: DataFrame, large: DataFrame, length: int) -> DataFrame:
    """The contexts of the open ``runs`` at ``large`` anchors.

    Large anchors are few, as each stands for a shard of text or more. They are
    looked up where the texts are read, which moves only what surrounds them.
    """
    common = runs.where("not settled").join(hinted(large), "anchor", "left_semi")
    if large.count() > BROADCAST_ROWS:
        return _contexts(with_open_runs(placed, common), length)
    only = np.array([r.anchor for r in large.collect()], np.int64)
    texts = rows.select(F.lit(0).cast("long").alias("anchor"), "doc", "sig", F.lit(0).alias("start"), F.col("text").cast("binary").alias("bytes"))
    place = ["anchor", "doc", "sig", "start"]
    return _anchored(texts, SEED_BYTES, length, only).join(hinted(common.select(*place)), place, "left_semi")


def _large(groups: DataFrame, size: Column) -> DataFrame:
    """The anchors whose rows have more bytes than a shard."""
    return stored(groups.groupBy("anchor").agg(F.sum(size).alias("size")).where(F.col("size") > SHARD_BYTES).select("anchor"), "large")


def _repeats(rows: DataFrame, placed: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``(doc, sig, start, n)``: the repeated windows of all open runs.

    Windows of a large anchor meet again on anchors of over half their length,
    which a short common phrase cannot fill. Where a long common passage ends,
    even these have too many surroundings; there each window is compared as a
    whole, by an aggregate that no task has to hold.
    """
    large = _large(runs.where("not settled"), F.col("n") + length - 1)
    if large.isEmpty():
        return _repeats_in_shards(_contexts(with_open_runs(placed, runs), length), length)
    usual = runs.join(hinted(large), "anchor", "left_anti")
    found = _repeats_in_shards(_contexts(with_open_runs(placed, usual), length), length)
    spread = stored(_anchored(_contexts_at(rows, placed, runs, large, length), (SEED_BYTES + length) // 2, length), "contexts")
    large = _large(spread, F.octet_length("bytes"))
    found = found.union(_repeats_in_shards(spread.join(hinted(large), "anchor", "left_anti"), length))
    if large.isEmpty():
        return found
    place = F.struct("doc", "sig", "start")
    windows = stored(_anchored(spread.join(hinted(large), "anchor", "left_semi"), length, length).drop("bytes"), "windows")
    first = windows.groupBy("anchor").agg(F.min(place).alias("_first"))
    return found.union(windows.join(first, "anchor").where(place > F.col("_first")).select("doc", "sig", "start", F.lit(1).alias("n")))


def drop_repeated_bytes(docs: DataFrame, length: int, with_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256, kept_bytes)`` of every row.

    A byte of the UTF-8 text is removed if it lies in a string of ``length``
    bytes that also starts earlier, in a document with a smaller id or further
    up in the same one, judged on the input. ``n_spans`` counts the removed
    stretches; ``kept_sha256`` is the digest of the bytes that stay, which need
    not be valid text. Null texts are empty. Rows without id come after all
    others; rows with equal ids are ordered by a hash of their texts, and equal
    rows count as one.
    """
    rows = keyed(docs, id_col, text_col)
    runs = shared_runs(rows, "byte", SEED_BYTES, length, within=True)
    placed = rows.repartition("doc", "sig")  # the texts move once, for both uses
    found = _repeats(rows, placed, runs, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy()
            owner, entry = list_of(batch.column(2))
            for part in text_slices(batch.column(1)):
                a, b = np.searchsorted(owner, [part.first, part.last])
                gone = covered_items(part.offsets[owner[a:b] - part.first] + entry["start"][a:b], entry["n"][a:b], length, len(part.data))
                removed = np.concatenate([[0], np.cumsum(gone)])[part.offsets]
                begins = gone & ~np.append(False, gone[:-1])
                inner = part.offsets[:-1][part.offsets[:-1] < len(gone)]
                begins[inner] = gone[inner]
                spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[part.offsets])
                left, ends = part.data[~gone].tobytes(), part.offsets - removed
                kept = [left[ends[i] : ends[i + 1]] for i in range(len(part))]
                ids = pa.array(doc[part.first : part.last], mask=doc[part.first : part.last] == NO_ID)
                columns = {"id": ids, "n_bytes": pa.array(np.diff(part.offsets)), "n_removed": pa.array(np.diff(removed)), "n_spans": pa.array(spans), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept])}
                if with_text:
                    columns["kept_bytes"] = pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept_bytes binary" if with_text else "")
    return with_repeats(placed, runs, found).select("doc", "text", "repeats").mapInArrow(run, schema).withColumnRenamed("id", id_col)
