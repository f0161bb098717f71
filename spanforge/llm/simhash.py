"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Each text becomes a 64-bit fingerprint. Two fingerprints are linked when they
differ in at most ``distance`` bits. The search splits the 64 bits into
partitions of correlated bits and gives each partition its own threshold: if
the thresholds sum to ``distance - partitions + 1``, any linked pair agrees
within the threshold on at least one partition. Dynamic programming spends the
thresholds where statistics of all fingerprints promise the fewest candidates.
Every fingerprint is then stored under its own bits of a partition, probes the
values within the threshold, and each pair that meets is verified in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.llm.arrays import TextSlice, text_slices, words_of
from spanforge.llm.components import connected_components, local_forest
from spanforge.session import cut_lineage, ship_package

BITS = 64
PAIRS_AT_ONCE = 1 << 21
#: One probe row is shuffled and sorted, which costs about as much as comparing this many pairs.
PROBE_COST = 100


def _bit_majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the bits that are set in over half of its hashes; zero without hashes."""
    out = np.zeros(len(first) - 1, np.uint64)
    counts = np.diff(first)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    # Bits are counted eight at a time in byte lanes, over blocks too short to overflow.
    blocks = -(-counts[some] // 255)
    block_first = np.concatenate([[0], np.cumsum(blocks)[:-1]])
    starts = np.repeat(first[some], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(block_first, blocks))
    lanes = np.zeros((len(starts), 8, 8), np.int64)
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        lanes[:, :, bit] = np.add.reduceat(ones, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
    totals = np.add.reduceat(lanes.reshape(-1, BITS), block_first, axis=0)
    major = totals * 2 > counts[some][:, None]
    out[some] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return out


def _fingerprints(part: TextSlice, shingle: int) -> np.ndarray:
    joined = [b" ".join(part.text(i).lower().split()) for i in range(len(part))]
    lengths = np.fromiter(map(len, joined), np.int64, len(joined))
    flat = b"".join(joined)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = words_of(TextSlice(part.first, part.last, np.frombuffer(flat, np.uint8), offsets))
    counts = np.where(words.counts() > 0, np.maximum(words.counts() - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    end = np.minimum(begin + shingle, np.repeat(words.first[1:], counts)) - 1
    digest = xxhash.xxh64_intdigest
    ranges = zip(words.starts[begin].tolist(), words.ends[end].tolist())
    hashes = np.fromiter((digest(flat[a:b], 42) for a, b in ranges), np.uint64, len(begin))
    return _bit_majority(hashes, first)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is the 64 bits as a signed long.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    shingle is ``shingle`` words joined by blanks, repeats included; a shorter
    text is one shingle. Bit i is set if it is set in over half the XXH64 hashes
    (seed 42) of the shingles. A text that is null or has no words gets zero.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(part, shingle) for part in text_slices(batch.column(1))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found).view(np.int64))], names=[id_col, "fingerprint"])

    schema = rows.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(run, schema)


@dataclass(frozen=True)
class Partition:
    """Some of the 64 bits, and how many of them may differ; -1 leaves the partition out."""

    bits: tuple[int, ...]
    threshold: int


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 1 << 15):
                bits = np.unpackbits(values[at : at + (1 << 15)].astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
                both += bits.T @ bits
            n += len(values)
        a, b = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(a, -1)), pa.array(np.append(b, -1)), pa.array(np.append(both[a, b], n).astype(np.int64))], names=["a", "b", "n"])

    rows = prints.select("fingerprint").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    both, n = np.zeros((BITS, BITS)), 0
    for a, b, count in rows:
        if a < 0:
            n = count
        else:
            both[a, b] = both[b, a] = count
    return n, both


def _correlated_groups(share: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Deal the bits into groups of nearly equal width, each grown around its most correlated bits."""
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-9))
    link = np.abs((share - np.outer(single, single)) / np.outer(spread, spread))
    np.fill_diagonal(link, 0)
    free, groups = set(range(BITS)), []
    for g in range(n_groups):
        width = BITS // n_groups + (g < BITS % n_groups)
        group = [max(free, key=lambda b: (link[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: (link[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _agreement(share: np.ndarray, bits: tuple[int, ...], most: int) -> list[float]:
    """Estimated shares of all pairs that differ in at most 0, 1, ... ``most`` of ``bits``.

    Mean and variance of the number of differing bits follow exactly from how
    often each two bits are set together; a beta-binomial law with these two
    moments gives the tail.
    """
    s = share[np.ix_(bits, bits)]
    p = np.diag(s)
    differ = 2 * p * (1 - p)
    one = p[:, None] - s
    both_differ = 2 * (s * (1 - p[:, None] - p[None, :] + s) + one * one.T)
    np.fill_diagonal(both_differ, differ)
    width, mean = len(bits), float(differ.sum())
    variance = float(both_differ.sum()) - mean * mean
    q = min(max(mean / width, 1e-6), 1 - 1e-6)
    overlap = min(max((variance / (width * q * (1 - q)) - 1) / max(width - 1, 1), 1e-6), 0.999)
    a, b = q * (1 / overlap - 1), (1 - q) * (1 / overlap - 1)
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    chance = [math.comb(width, k) * math.exp(beta(k + a, width - k + b) - beta(a, b)) for k in range(most + 1)]
    return np.cumsum(chance).tolist()


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[Partition]:
    """The partitions and thresholds with the lowest estimated cost for ``n`` fingerprints."""
    share = both / max(n, 1)
    best: tuple[float, list[Partition]] | None = None
    for parts in range(1 if distance == 0 else 2, distance + 2):
        groups = _correlated_groups(share, parts)
        costs = []
        for bits in groups:
            agree = _agreement(share, bits, distance)
            probes = np.cumsum([math.comb(len(bits), k) for k in range(distance + 1)])
            costs.append([0.0] + [n * n * agree[t] + PROBE_COST * n * float(probes[t]) for t in range(distance + 1)])
        # cheapest[s]: lowest cost so far with thresholds that sum to s, each counted from -1
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (total, chosen) in cheapest.items():
                for extra in range(distance + 2 - spent):
                    option = (total + cost[extra], [*chosen, extra - 1])
                    if spent + extra not in step or option < step[spent + extra]:
                        step[spent + extra] = option
            cheapest = step
        total, thresholds = cheapest[distance + 1]
        if best is None or total < best[0]:
            best = total, [Partition(b, t) for b, t in zip(groups, thresholds)]
    return best[1]


@lru_cache(maxsize=64)
def _flips(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    """Every mask that flips 1 to ``threshold`` of ``bits``."""
    masks = [sum(1 << b for b in chosen) for k in range(1, threshold + 1) for chosen in combinations(bits, k)]
    return np.array(masks, np.uint64)


def _probe_rows(values: np.ndarray, plan: list[Partition]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows (partition, key, fingerprint, visitor) to meet in: one at home, the others as a visitor."""
    for number, part in enumerate(plan):
        if part.threshold < 0:
            continue
        own = values & np.uint64(sum(1 << b for b in part.bits))
        yield np.full(len(own), number), own, values, np.zeros(len(own), bool)
        for mask in _flips(part.bits, part.threshold):
            key = own ^ mask
            up = key > own  # of two fingerprints with different keys, the one with the lower key visits
            yield np.full(int(up.sum()), number), key[up], values[up], np.ones(int(up.sum()), bool)


def _near(one: np.uint64, others: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(others ^ one) <= distance


def _links_of_large(home: np.ndarray, visiting: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all that meet in one large group, without comparing those already joined."""
    a, b = [], []
    free, guests = home, visiting
    while len(free):
        front, free = [free[0]], free[1:]
        while front:
            one = front.pop()
            near = _near(one, free, distance)
            joined, free = free[near], free[~near]
            met = _near(one, guests, distance)
            a.append(np.full(len(joined) + int(met.sum()), one))
            b.append(np.concatenate([joined, guests[met]]))
            front.extend(joined)
    return np.concatenate(a), np.concatenate(b)


def _group_links(group: np.ndarray, values: np.ndarray, visitor: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among rows sorted by group, those at home first in each."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(first, len(group)))
    at_home = np.add.reduceat(~visitor, first)
    rows = np.arange(len(group))
    begin = np.repeat(first, size)
    partners = np.minimum(rows - begin, np.repeat(at_home, size))
    large = at_home * size > PAIRS_AT_ONCE
    partners[np.repeat(large, size)] = 0
    a, b = [], []
    for g in np.flatnonzero(large):
        cut, end = first[g] + at_home[g], first[g] + size[g]
        x, y = _links_of_large(values[first[g] : cut], values[cut:end], distance)
        a.append(x)
        b.append(y)
    total = np.cumsum(partners)
    at = 0
    while at < len(rows):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        n = partners[at:to]
        right = np.repeat(rows[at:to], n)
        left = np.repeat(begin[at:to], n) + np.arange(len(right)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count(values[left] ^ values[right]) <= distance
        a.append(values[left[near]])
        b.append(values[right[near]])
        at = to
    return np.concatenate(a), np.concatenate(b)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join every two distinct fingerprints within ``distance`` bits.

    Of links inside one dense group only as many are kept as join its members.
    """
    ship_package(prints.sparkSession)
    n, both = bit_statistics(prints)
    plan = plan_partitions(n, both, distance)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, key, value, visitor in _probe_rows(values, plan):
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(value.view(np.int64)), pa.array(visitor)], names=["part", "key", "value", "visitor"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            part, key, value, visitor = columns
            change = np.append(False, (part[1:] != part[:-1]) | (key[1:] != key[:-1]))
            a, b = local_forest(*_group_links(np.cumsum(change), value.view(np.uint64), visitor, distance))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        held: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(now[0]):
                continue
            held.append(now)
            rows += len(now[0])
            if rows < 1 << 18 or (now[0][-1] == held[0][0][0] and now[1][-1] == held[0][1][0]):
                continue  # too few rows, or still inside one group
            columns = [np.concatenate(c) for c in zip(*held)]
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            cut = int(np.argmax(last))
            yield links([c[:cut] for c in columns])
            held, rows = [[c[cut:] for c in columns]], len(last) - cut
        if held:
            yield links([np.concatenate(c) for c in zip(*held)])

    met = prints.select("fingerprint").mapInArrow(meet, "part int, key long, value long, visitor boolean")
    grouped = met.repartition("part", "key").sortWithinPartitions("part", "key", "visitor")
    return grouped.mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)``: documents whose fingerprints are linked, directly or by others.

    ``component_id`` is the smallest id of the group, the document's own
    included; texts without words share the zero fingerprint and are linked like
    any others. Rows with a null id take part in linking, but never name a group
    unless it has no other id. Repeated rows stay repeated.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("low"))
    parts = connected_components(near_links(distinct, distance)).select(F.col("node").alias("fingerprint"), F.col("component").alias("_root"))
    rooted = distinct.join(parts, "fingerprint", "left").select("fingerprint", "low", F.coalesce("_root", "fingerprint").alias("_root"))
    names = rooted.groupBy("_root").agg(F.min("low").alias("component_id"))
    return prints.join(rooted.join(names, "_root").select("fingerprint", "component_id"), "fingerprint", "left").select(id_col, "fingerprint", "component_id")
