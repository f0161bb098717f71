"""Similarity join of documents by the Jaccard index of their word n-grams.

Two documents link when their sets of shingles (n-grams of words) share enough
of their union. A document can then miss only a few of its shingles in any
partner, and three steps build on that:

1. Rare content: a document with more shingles of its own than it may miss has
   no partner. Counting which shingles occur in a second document settles most
   of a corpus at 32 bits a shingle.
2. Prefixes: the sets that are left are ordered from rare to frequent shingles.
   Linked sets share a signature within a short prefix of this order. A rare
   shingle is a signature by itself; frequent ones are dealt into classes and
   count in combinations of two of a class, for which the prefix is extended.
3. Verification: sets that meet on a signature are compared in full. Signatures
   of the same sets form one group. Few pivots of each group meet all others
   first. This connects most of a group; only sets that stay apart from its
   largest part become further pivots. Sketches rule out most sets that differ
   too much before their shingles are moved. If the first pivots connect most of
   a group, it costs about as many full comparisons as it has members; if they
   connect little, many more pairs are compared. No link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforge.llm.arrays import LOWER, RangeHash, TextSlice, content_hashes, mix, text_slices, words_of
from spanforge.llm.components import connected_components
from spanforge.llm.sizes import hinted, stored
from spanforge.session import ship_package

#: Bytes of text whose shingles a task sends at once, and shingles that one task of the count holds.
SLICE_BYTES, SHINGLES_AT_ONCE = 1 << 23, 1 << 22
#: A shingle is frequent from this many sets on.
FREQUENT = 100
#: Sets below two to this power are too small to leave shingles out of the count: all theirs are treated as rare.
SMALL = 6
#: The largest groups of a set, by which two sets that meet often know where to be compared.
LARGEST = 8
#: Pivots of a group in the first round, and how their number grows.
PIVOTS, MORE_PIVOTS = 2, 256
#: 64-bit numbers in a sketch.
SKETCH = 4
#: Pivots that are sent to every executor; more are shuffled.
PIVOT_ROWS = 100_000


def _missing(n, percent: int):
    """How many of ``n`` shingles a partner may lack at ``percent`` similarity (integers or columns)."""
    if isinstance(n, Column):
        return n - F.floor((n * percent + 99) / 100)
    return n - (n * percent + 99) // 100


def _shingles(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingle hashes in order of their text, where each text's begin, and a digest of each text's words."""
    data = LOWER[part.data]
    words = words_of(part)
    hashes = content_hashes(data, words.starts, words.ends)
    count = np.where(words.counts() > 0, np.maximum(words.counts() - length + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    found = RangeHash(hashes).of(begin, np.minimum(begin + length, np.repeat(words.first[1:], count)))
    owner = np.repeat(np.arange(len(part)), count)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
    digests = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
    return found[new], np.searchsorted(owner[new], np.arange(len(part) + 1)), digests


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


#: What the tasks that count shingles send each other: shingles of texts, with
#: the number of each text, or (without ``hashes``) numbers already counted.
SENT = pa.schema([("block", pa.int64()), ("names", pa.binary()), ("runs", pa.binary()), ("hashes", pa.binary())])


def text_classes(rows: DataFrame, length: int) -> DataFrame:
    """``rows(id, text_hash, text)`` to ``(id, text_hash, words, n)``: a digest of the words and the size of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                _, first, digests = _shingles(part, length)
                keys = {c: batch.column(i).slice(part.first, len(part)) for i, c in enumerate(("id", "text_hash"))}
                yield _batch(**keys, words=pa.array(digests, pa.binary()), n=pa.array(np.diff(first)))

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, text_hash long, words binary, n long")


def _sums_by_name(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(names, return_inverse=True)
    return found, np.bincount(which, weights=counts, minlength=len(found)).astype(np.int64)


def _occur_again(values: np.ndarray) -> np.ndarray:
    """Which of the 32-bit ``values`` stand at several places; sorts them with their places in one array to save memory."""
    placed = values.astype(np.uint64)
    placed <<= np.uint64(32)
    placed |= np.arange(len(values), dtype=np.uint64)
    placed.sort()
    order = placed.astype(np.uint32)
    placed >>= np.uint64(32)
    same = placed[1:] == placed[:-1]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def _u32(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def shared_counts(rows: DataFrame, length: int, total: int) -> DataFrame:
    """``(text_hash, shared)``: how many shingles of a text may occur in another row too.

    ``total`` is the number of shingles of all rows. They are dealt into blocks
    by hash, and 32 further bits tell them apart there; a chance agreement only
    raises a count. A task reports a shingle that several of its texts hold once
    for all of them, so that no block grows with the copies of a text.
    """
    blocks = -(-total // SHINGLES_AT_ONCE) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).to_numpy()
            for part in text_slices(batch.column(2), SLICE_BYTES):
                found, first, _ = _shingles(part, length)
                if not len(found):
                    continue
                name = names[part.first : part.last]
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                order = np.argsort(found, kind="stable")
                new = np.append(True, np.diff(found[order]) != 0)
                times = np.diff(np.append(np.flatnonzero(new), len(found)))
                common = np.zeros(len(found), bool)
                common[order] = np.repeat(times > 1, times)
                witness = found[order][new][times > 1]
                here = np.bincount(owner[common], minlength=len(part))
                some = np.flatnonzero(here)
                if len(some):
                    yield pa.RecordBatch.from_pydict({"block": [int(found[0] % np.uint64(blocks))], "names": [name[some].tobytes()], "runs": [_u32(here[some])], "hashes": [None]}, SENT)
                alone, owner = found[~common], owner[~common]
                # The shingles without an owner come last in their block.
                value = np.append(alone, witness)
                owner = np.append(owner, np.full(len(witness), len(part)))
                block = (value % np.uint64(blocks)).astype(np.int64)
                order = np.lexsort((owner, block))
                value, owner, block = value[order], owner[order], block[order]
                borders = np.flatnonzero(np.append(True, np.diff(block) != 0))
                out: dict[str, list] = {"block": [], "names": [], "runs": [], "hashes": []}
                for a, b in zip(borders.tolist(), [*borders[1:].tolist(), len(block)]):
                    own = owner[a:b][owner[a:b] < len(part)]
                    starts = np.flatnonzero(np.append(True, np.diff(own) != 0))[: len(own)]
                    out["block"].append(int(block[a]))
                    out["names"].append(name[own[starts]].tobytes())
                    out["runs"].append(_u32(np.diff(np.append(starts, len(own)))))
                    out["hashes"].append(_u32(value[a:b] >> np.uint64(32)))
                yield pa.RecordBatch.from_pydict(out, SENT)

    def packed(names: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Counts on their way to the texts, dealt into blocks by name."""
        block = names.view(np.uint64) % np.uint64(blocks)
        order = np.argsort(block, kind="stable")
        borders = np.searchsorted(block[order], np.arange(blocks + 1))
        parts = [order[a:b] for a, b in zip(borders, borders[1:]) if a < b]
        return pa.table({"block": [int(block[p[0]]) for p in parts], "names": [names[p].tobytes() for p in parts], "runs": [_u32(counts[p]) for p in parts]}, SENT.remove(3))

    def count(table: pa.Table) -> pa.Table:
        counts, names = [], []
        sent = [(np.frombuffer(n, "<i8"), np.frombuffer(r, "<u4").astype(np.int64), h) for n, r, h in zip(*(table.column(c).to_pylist() for c in ("names", "runs", "hashes")))]
        hashes = [np.frombuffer(h, "<u4") for *_, h in sent if h is not None]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint32)
        before = np.zeros(len(every) + 1, np.int64)
        np.cumsum(_occur_again(every), out=before[1:])
        at = 0
        for name, runs, own in sent:
            if own is None:
                found = runs
            else:
                found = np.diff(before[at + np.concatenate([[0], np.cumsum(runs)])])
                at += len(own) // 4
            names.append(name[found > 0])
            counts.append(found[found > 0])
        return packed(*_sums_by_name(np.concatenate(names), np.concatenate(counts)))

    def add(table: pa.Table) -> pa.Table:
        names, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("names", "<i8"), ("runs", "<u4")))
        return pa.table(dict(zip(("text_hash", "shared"), _sums_by_name(names, counts))))

    sent = rows.mapInArrow(send, "block long, names binary, runs binary, hashes binary")
    counted = sent.groupBy("block").applyInArrow(count, "block long, names binary, runs binary")
    return counted.groupBy("block").applyInArrow(add, "text_hash long, shared long")


def _sketches(found: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, whether it holds an odd number of shingles of each of ``64 * SKETCH`` classes.

    A shingle that only one of two sets holds changes one bit. So two sketches
    never differ in more bits than their sets do in shingles.
    """
    kind = mix(found) % np.uint64(64 * SKETCH)
    sketch = np.zeros((len(first) - 1, SKETCH), np.uint64)
    before = np.zeros(len(found) + 1, np.uint64)
    for i in range(SKETCH):
        bits = np.where(kind // np.uint64(64) == i, np.uint64(1) << (kind % np.uint64(64)), np.uint64(0))
        np.bitwise_xor.accumulate(bits, out=before[1:])
        sketch[:, i] = before[first[1:]] ^ before[first[:-1]]
    return pa.ListArray.from_arrays(np.arange(len(first), dtype=np.int32) * SKETCH, sketch.ravel().view(np.int64))


def _sets_of(rows: DataFrame, length: int) -> DataFrame:
    """``(words, n, sketch, shingles)`` of each different text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found, first, digests = _shingles(part, length)
                yield _batch(words=pa.array(digests, pa.binary()), n=pa.array(np.diff(first)), sketch=_sketches(found, first), shingles=pa.ListArray.from_arrays(first.astype(np.int32), found.view(np.int64)))

    return rows.select("text").mapInArrow(run, "words binary, n long, sketch array<long>, shingles array<long>").dropDuplicates(["words"])


def _levels(n: Column, percent: int) -> Column:
    """The powers of two whose range holds the size of some possible partner: one or two."""
    low, high = F.floor((n * percent + 99) / 100), F.floor(n * 100 / percent)
    return F.array_distinct(F.array(*[F.floor(F.log2(F.greatest(x, F.lit(1)).cast("double")) + 1e-12).cast("int") for x in (low, high)]))


def _signatures_of(df: np.ndarray, shingle: np.ndarray, left: int, level: int, frequent: int) -> np.ndarray:
    """The signatures of one set, whose shingles are given from rare to frequent."""
    common = (df >= frequent) & (level >= SMALL)
    kind = shingle % np.uint64(1 << max(0, level - 5))
    # Each frequent shingle counts unless it is the first of its class.
    covers = ~common
    at = np.flatnonzero(common)
    first = np.unique(kind[at], return_index=True)[1]
    covers[np.delete(at, first)] = True
    end = int(np.searchsorted(np.cumsum(covers), left)) + 1
    common, kind, shingle = common[:end], kind[:end], shingle[:end]
    found = [shingle[~common]]
    for k in np.unique(kind[common]):
        own = np.sort(shingle[common & (kind == k)])
        x, y = np.triu_indices(len(own), 1)
        found.append(mix(own[x]) ^ own[y])
    return np.concatenate(found)


def signatures(sets: DataFrame, percent: int, frequent: int = FREQUENT) -> DataFrame:
    """``(signature, words, n, own)``; sets linked at ``percent`` similarity share at least one signature.

    ``own`` counts the shingles that no other set holds. Take the linked set whose prefix ends first. If it shared no signature, it
    would miss in its partner every rare shingle of the prefix and all but one
    of each class of frequent ones. The prefix is made just long enough for
    this to be more than it may miss.
    """
    ship_package(sets.sparkSession)
    tokens = sets.select("words", "n", F.explode("shingles").alias("shingle"))
    counts = tokens.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    known = tokens.join(counts, "shingle").groupBy("words", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("known"))
    # Shingles of this set alone come first in its order; they need no signature.
    known = known.withColumn("own", F.col("n") - F.size("known")).withColumn("left", _missing(F.col("n"), percent) + 1 - F.col("own")).where("left > 0")
    rows = known.select("words", "n", "own", "left", _levels(F.col("n"), percent).alias("levels"), F.col("known.df").alias("df"), F.col("known.shingle").alias("shingle"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            out: list[np.ndarray] = []
            dfs, shingles = batch.column(5).flatten().to_numpy(), batch.column(6).flatten().to_numpy().view(np.uint64)
            borders = np.concatenate([[0], np.cumsum(batch.column(5).value_lengths().to_numpy())]).tolist()
            for left, levels, a, b in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), borders, borders[1:]):
                found = [_signatures_of(dfs[a:b], shingles[a:b], left, level, frequent) for level in levels]
                out.append(np.unique(np.concatenate(found)).view(np.int64))
            times = np.array([len(o) for o in out], np.int64)
            which = pa.array(np.repeat(np.arange(len(out)), times))
            if len(which):
                yield _batch(signature=pa.array(np.concatenate(out)), **{c: batch.column(i).take(which) for i, c in enumerate(("words", "n", "own"))})

    return rows.mapInArrow(run, "signature long, words binary, n long, own long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` that reach ``percent`` similarity.

    Both sets of a pair travel to a place of its own, so a pivot with many pairs is no burden to one task.
    """
    pairs = hinted(pairs)
    x = sets.select(F.col("words").alias("a"), F.col("shingles").alias("x")).join(pairs, "a")
    y = sets.select(F.col("words").alias("b"), F.col("shingles").alias("y")).join(pairs, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return x.join(y, ["a", "b"]).where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _groups(found: DataFrame) -> DataFrame:
    """The sets that meet on a signature, with ``largest``: the few largest groups of each set.

    Similar sets share many signatures. Of all signatures that the same sets
    have, one is kept: the others would only repeat its comparisons.
    """
    members = [F.bit_xor(F.xxhash64("words", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    groups = found.groupBy("signature").agg(F.count("*").alias("size"), *members).where("size > 1")
    different = groups.groupBy("size", "members_0", "members_1").agg(F.min("signature").alias("signature")).select("signature", "size")
    ordered = F.sort_array(F.collect_list(F.struct("size", "signature")), asc=False)["signature"]
    met = found.join(different, "signature").groupBy("words", "n", "own").agg(ordered.alias("groups"))
    return met.select(F.explode("groups").alias("signature"), "words", "n", "own", F.slice("groups", 1, LARGEST).alias("largest"))


def _can_link(percent: int) -> Column:
    """Whether sizes and sketches allow a link: what only one of two sets holds lies outside their intersection."""
    shared = F.least(F.col("n") - F.col("own"), F.col("m") - F.col("m_own"))
    sizes = 100 * shared >= percent * F.greatest(F.col("n") + F.col("m_own"), F.col("m") + F.col("own"))
    apart = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("m_sketch")[i])) for i in range(SKETCH))
    return sizes & ((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("m")))


def similar_sets(sets: DataFrame, percent: int, frequent: int = FREQUENT) -> DataFrame:
    """``(node, component)``: sets connected by links of ``percent`` similarity; sets without links do not appear.

    A pivot is compared with all of its group and is then done. Members of the
    largest part of a group need not be pivots once all others were. The first
    pivots are the sets with the fewest shingles of their own, which stand in
    the middle of a group; then the least connected come first. Two sets that
    meet in several large groups are compared in one of them.
    """
    found = stored(signatures(sets, percent, frequent), "jaccard-signatures")
    met = stored(_groups(found).join(hinted(sets.select("words", "sketch")), "words"), "jaccard-groups")
    named = met.withColumn("part", F.col("words"))
    waiting, done, parts, pivots = named.withColumn("size", F.lit(1).cast("long")), None, None, PIVOTS
    while True:
        turn = F.row_number().over(Window.partitionBy("signature").orderBy("size", F.col("own") / F.col("n"), "words"))
        first = waiting.withColumn("turn", turn).where(F.col("turn") <= pivots)
        names = {"words": "b", "n": "m", "own": "m_own", "sketch": "m_sketch", "part": "other", "largest": "also"}
        chosen = stored(first.select("signature", *[F.col(c).alias(to) for c, to in names.items()]), "jaccard-chosen")
        here = F.coalesce(F.array_min(F.array_intersect("largest", "also")), F.col("signature")) == F.col("signature")
        pairs = named.join(hinted(chosen, PIVOT_ROWS), "signature").where((F.col("part") != F.col("other")) & _can_link(percent) & here)
        pairs = pairs.select(F.greatest("words", "b").alias("a"), F.least("words", "b").alias("b")).distinct()
        links = stored(_verified(stored(pairs, "jaccard-pairs"), sets, percent), "jaccard-links")
        if parts is None:
            parts = stored(connected_components(links), "jaccard-parts")
        elif not links.isEmpty():
            parts = stored(connected_components(links.union(parts)), "jaccard-parts")
        now = chosen.select("signature", F.col("b").alias("words"))
        done = now if done is None else done.union(now)
        named = met.join(hinted(parts.withColumnRenamed("node", "words")), "words", "left")
        named = stored(named.withColumn("part", F.coalesce("component", "words")).drop("component"), "jaccard-named")
        # All members outside the largest part of their group must have been pivots.
        sizes = stored(named.groupBy("signature", "part").agg(F.count("*").alias("size")), "jaccard-sizes")
        largest = sizes.groupBy("signature").agg(F.max(F.struct("size", "part"))["part"].alias("part"))
        apart = stored(sizes.join(largest, ["signature", "part"], "left_anti"), "jaccard-apart")
        waiting = named.join(hinted(apart), ["signature", "part"]).join(hinted(done), ["signature", "words"], "left_anti")
        waiting = stored(waiting, "jaccard-waiting")
        if waiting.isEmpty():
            return parts
        pivots *= MORE_PIVOTS


def similar_documents(docs: DataFrame, length: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row, linked at ``percent`` Jaccard similarity of shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    shingle is ``length`` words in a row; a shorter text is one shingle. Null
    texts and texts without words have an empty set and link with nothing.
    ``component_id`` is the smallest id of all documents that links lead to, the
    document's own included. Rows with a null id take part in linking and name a
    group only if it has no other id. Repeated rows stay repeated.
    """
    ship_package(docs.sparkSession)
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    prints = stored(text_classes(rows, length), "jaccard-texts")
    classes = prints.where("n > 0").groupBy("words", "n").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.select("words", "n", "copies", "first", F.col("first.id").alias("low"), F.col("first.text_hash").alias("text_hash")), "jaccard-classes")
    total = prints.agg(F.sum("n")).first()[0] or 0
    # Only the first text of each class counts, and goes on if others hold enough of it.
    copies = prints.join(hinted(classes.where("copies > 1").select("words", "first")), "words").select(place.alias("place"), "first").where("place <> first")
    one = rows.withColumn("place", place).join(hinted(stored(copies.select("place").distinct(), "jaccard-copies")), "place", "left_anti")
    shared = shared_counts(one.select("id", "text_hash", "text"), length, total)
    able = classes.join(shared, "text_hash").where(F.col("n") - F.col("shared") <= _missing(F.col("n"), percent)).select("text_hash")
    sets = stored(_sets_of(rows.join(hinted(stored(able, "jaccard-able")), "text_hash", "left_semi"), length), "jaccard-sets")
    parts = similar_sets(sets, percent).select(F.col("node").alias("words"), "component")
    rooted = classes.join(parts, "words", "left").where("copies > 1 or component is not null").select("words", "low", F.coalesce("component", "words").alias("component"))
    names = rooted.groupBy("component").agg(F.min("low").alias("component_id"))
    named = stored(rooted.join(names, "component").select("words", "component_id"), "jaccard-names")
    return prints.join(hinted(named), "words", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
