"""Pack tokenised documents into sequences of one length with little padding.

Documents are tokenised and packed where they are read; nothing is shuffled. A
document's full sequences are cut off first. The rests are gathered into blocks
of a few dozen sequences and dealt out by Karmarkar-Karp multiway differencing,
which keeps joining the two most uneven partial divisions so that the fullest
sequence of one meets the emptiest of the other. The sequences of a block end up
nearly equal in length; when one would exceed the capacity, the block is dealt
out again over one sequence more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.llm.arrays import text_slices
from spanforge.llm.tokens import encoder
from spanforge.session import ship_package

#: Sequences in a block, the tokens a block leaves free, and the size and number
#: of small pieces that even the sequences out.
BLOCK = 32
SLACK = 16 * BLOCK
FILL = 32
FILLS = 2 * BLOCK


def difference(sizes: list[int], n_bins: int) -> list[list[int]]:
    """Karmarkar-Karp: divide items over ``n_bins`` bins of nearly equal sums; gives item numbers per bin."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(0, ())] * (n_bins - 1) + [(size, (i,))]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        merged = sorted(((a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(one, reversed(two))), key=lambda bin: bin[0])
        low = merged[0][0]
        heapq.heappush(heap, (low - merged[-1][0], order, [(size - low, items) for size, items in merged]))

    def flat(tree) -> list[int]:
        found, stack = [], [tree]
        while stack:
            top = stack.pop()
            if isinstance(top, int):
                found.append(top)
            else:
                stack.extend(top)
        return sorted(found)

    return [flat(tree) for _, tree in heap[0][2]] if heap else []


def deal(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins that hold at most ``capacity`` each; their number rises until that is so."""
    n_bins = max(1, -(-sum(sizes) // capacity))
    while True:
        bins = difference(sizes, n_bins)
        if all(sum(sizes[i] for i in one) <= capacity for one in bins):
            return [one for one in bins if one]
        n_bins += 1


class _Packer:
    """Collects pieces (document, start, ids, tokens of the document, row) and gives them sequence ids and offsets."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: list[tuple] = []
        self.tokens = self.rows = 0
        self.out: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.out.append((*piece[:4], self.next_id, offset))
            offset += len(piece[2])
        self.next_id += 1

    def add(self, doc, total: int, ids: np.ndarray) -> None:
        self.rows += 1
        whole = len(ids) // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            self._place([(doc, at, ids[at : at + self.capacity], total, self.rows)])
        at, limit = whole, BLOCK * self.capacity - SLACK
        while at < len(ids):
            take = min(len(ids) - at, limit - self.tokens)
            self.waiting.append((doc, at, ids[at : at + take], total, self.rows))
            self.tokens += take
            at += take
            if self.tokens == limit:
                self.flush()

    def flush(self) -> None:
        """Deal out the block; its longest pieces are cut small to fill the gaps."""
        pieces, small = [], 0
        for doc, at, ids, total, row in sorted(self.waiting, key=lambda p: -len(p[2])):
            step = FILL if small < FILLS else len(ids)
            small += FILL < len(ids) and len(ids) // step
            pieces += [(doc, at + i, ids[i : i + step], total, row) for i in range(0, len(ids), step)]
        for one in deal([len(p[2]) for p in pieces], self.capacity):
            joined: list[tuple] = []
            for piece in sorted((pieces[i] for i in one), key=lambda p: (p[4], p[1])):
                last = joined[-1] if joined else None
                if last and last[4] == piece[4] and last[1] + len(last[2]) == piece[1]:
                    joined[-1] = (*last[:2], np.concatenate([last[2], piece[2]]), *last[3:])
                else:
                    joined.append(piece)
            self._place(joined)
        self.waiting, self.tokens = [], 0


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``(id, start, length, ids, doc_tokens, sequence_id, offset)``.

    Every document gives the ids of its whole text and then ``end_id``; a null or
    empty text gives ``end_id`` alone. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers. Pieces of a sequence follow each
    other from offset 0. Each row is packed on its own, also when ids repeat.
    ``tokenizer`` is a file that every executor can read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    id_type = rows.schema[0].dataType.simpleString()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        kind = pa.int64()

        def ready() -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset = zip(*packer.out)
            packer.out = []
            columns = [pa.array(doc, kind), pa.array(start, pa.int64()), pa.array(list(map(len, ids)), pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            kind = batch.column(0).type
            for part in text_slices(batch.column(1)):
                ids, bounds = encoder(tokenizer).encode(part)
                for i, doc in enumerate(batch.column(0).slice(part.first, len(part)).to_pylist()):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id))
                    packer.add(doc, len(own), own)
                if packer.out:
                    yield ready()
        packer.flush()
        if packer.out:
            yield ready()

    return rows.mapInArrow(run, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
