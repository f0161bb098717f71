"""Token-id files in a patched frame-of-reference format, and the jobs that write and read them.

A file holds the ids of consecutive documents. The ids are cut into blocks of
128. A block stores its smallest id once and the differences to it in as few
bits as suit 90 % of them; each larger difference goes to the block's exception
list in full. The footer lists where every block and every document starts, so
that a reader can decode any part of a file alone.

    magic | blocks | block starts u64, minima u32, widths u8, exceptions u8
          | document ids i64, nulls u8, lengths u64 | sizes and magic

A block is ``16 * width`` bytes of packed differences, then five bytes for each
exception: position u8 and difference u32. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge.llm.arrays import text_slices
from spanforge.llm.tokens import encoder
from spanforge.session import cut_lineage, ship_package

MAGIC = b"PFORTOK1"
BLOCK = 128
#: The rank in a block whose difference sets the width.
RANK = BLOCK * 9 // 10
#: Ids that are packed or unpacked at once.
CHUNK = BLOCK << 9
_TAIL = struct.Struct("<QQQ8s")


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.where(values > 0, np.floor(np.log2(np.maximum(values, 1).astype(np.float64))).astype(np.int64) + 1, 0)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the blocks of ``ids``, and each block's size, minimum, width and exceptions.

    A last block that is not full is filled up with its last id.
    """
    n_blocks = -(-len(ids) // BLOCK)
    full = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, np.int64)
    full[: len(ids)] = ids
    low = full.reshape(n_blocks, BLOCK).min(axis=1)
    values = (full.reshape(n_blocks, BLOCK) - low[:, None]).astype(np.uint32)
    width = _bit_length(np.sort(values, axis=1)[:, RANK])
    over = values >= (1 << width)[:, None]
    patches = over.sum(axis=1)
    size = 16 * width + 5 * patches
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(values[rows].astype("<u4").view(np.uint8).ravel(), bitorder="little").reshape(len(rows), BLOCK, 32)
        packed = np.packbits(bits[:, :, :w].ravel(), bitorder="little").reshape(len(rows), -1)
        out[start[rows][:, None] + np.arange(16 * w)] = packed
    block, place = np.nonzero(over)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(patches) - patches, patches)
    at = start[block] + 16 * width[block] + 5 * nth
    out[at] = place
    out[at[:, None] + 1 + np.arange(4)] = values[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), size, low, width, patches


def decode_blocks(data: np.ndarray, start: np.ndarray, low: np.ndarray, width: np.ndarray, patches: np.ndarray) -> np.ndarray:
    """The ids of some blocks; ``start`` says where each begins in ``data``."""
    values = np.zeros((len(start), BLOCK), np.int64)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        packed = data[start[rows][:, None] + np.arange(16 * w)]
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed.ravel(), bitorder="little").reshape(len(rows), BLOCK, w)
        values[rows] = np.packbits(bits.ravel(), bitorder="little").view("<u4").reshape(len(rows), BLOCK)
    block = np.repeat(np.arange(len(start)), patches)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(patches) - patches, patches)
    at = start[block] + 16 * width[block] + 5 * nth
    values[block, data[at]] = data[at[:, None] + 1 + np.arange(4)].copy().view("<u4").ravel()
    return (values + low[:, None]).ravel().astype(np.uint32)


def open_store(url: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder or file that all executors share."""
    return pafs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


class TokenFileWriter:
    """Writes one file as ids come in; holds one chunk and the footer in memory."""

    def __init__(self, stream) -> None:
        self._stream = stream
        self._stream.write(MAGIC)
        self._rest: list[np.ndarray] = []
        self._held = self.n_ids = 0
        self._blocks: list[tuple[np.ndarray, ...]] = []
        self._docs: list[tuple[np.ndarray, ...]] = []

    def add(self, doc_ids: np.ndarray, nulls: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._docs.append((doc_ids.astype("<i8"), nulls.astype(np.uint8), lengths.astype("<u8")))
        self._rest.append(ids)
        self._held += len(ids)
        self.n_ids += len(ids)
        if self._held >= CHUNK:
            held = np.concatenate(self._rest)
            whole = len(held) // BLOCK * BLOCK
            self._write(held[:whole])
            self._rest, self._held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray) -> None:
        for at in range(0, len(ids), CHUNK):
            data, *index = encode_blocks(ids[at : at + CHUNK])
            self._stream.write(data)
            self._blocks.append(tuple(index))

    def close(self) -> int:
        """Write the last block and the footer; gives the number of documents."""
        self._write(np.concatenate(self._rest) if self._rest else np.zeros(0, np.uint32))
        size, low, width, patches = (np.concatenate(x) for x in zip(*self._blocks)) if self._blocks else [np.zeros(0, np.int64)] * 4
        doc_ids, nulls, lengths = (np.concatenate(x) for x in zip(*self._docs)) if self._docs else [np.zeros(0, np.int64)] * 3
        start = len(MAGIC) + np.cumsum(size) - size
        for column, kind in ((start, "<u8"), (low, "<u4"), (width, "u1"), (patches, "u1"), (doc_ids, "<i8"), (nulls, "u1"), (lengths, "<u8")):
            self._stream.write(column.astype(kind).tobytes())
        self._stream.write(_TAIL.pack(len(start), len(doc_ids), self.n_ids, MAGIC))
        self._stream.close()
        return len(doc_ids)


class TokenFile:
    """Random access to one file."""

    def __init__(self, url: str):
        store, path = open_store(url)
        self._file = store.open_input_file(path)
        end = self._file.size()
        n_blocks, n_docs, self.n_ids, magic = _TAIL.unpack(self._file.read_at(_TAIL.size, end - _TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{url} is not a token file, or was cut short")
        footer = 14 * n_blocks + 17 * n_docs
        self._end = end - _TAIL.size - footer
        data, at = self._file.read_at(footer, self._end), 0
        columns = []
        for kind, n in (("<u8", n_blocks), ("<u4", n_blocks), ("u1", n_blocks), ("u1", n_blocks), ("<i8", n_docs), ("u1", n_docs), ("<u8", n_docs)):
            columns.append(np.frombuffer(data, kind, n, at))
            at += columns[-1].nbytes
        self._start, self._low, self._width, self._patches = (c.astype(np.int64) for c in columns[:4])
        self.doc_ids, self.nulls, self.lengths = columns[4], columns[5].astype(bool), columns[6].astype(np.int64)
        self._ends = np.append(self._start, self._end)

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` to before ``last``."""
        if last <= first:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-last // BLOCK)
        begin = int(self._ends[a])
        data = np.frombuffer(self._file.read_at(int(self._ends[b]) - begin, begin), np.uint8)
        ids = decode_blocks(data, self._start[a:b] - begin, self._low[a:b], self._width[a:b], self._patches[a:b])
        return ids[first - a * BLOCK : last - a * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts in ascending id order into files below ``folder``.

    Returns ``(file, start, n_docs, n_ids)``, ``start`` being the ids in all
    files before. Each document ends with ``end_id``; a null or empty text gives
    that id alone. Null ids come first, equal ids in the order of their texts. A
    file gets its name when it is complete, so a task can be repeated. ``folder``
    must be shared by all executors.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    ordered = rows.repartitionByRange("_id").sortWithinPartitions("_id", "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, draft = f"part-{number:06d}.tok", f"draft-{uuid.uuid4().hex}"
        writer = TokenFileWriter(store.open_output_stream(f"{path}/{draft}"))
        for batch in batches:
            doc_ids, nulls = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1)):
                ids, bounds = encoder(tokenizer).encode(part)
                ids = np.insert(ids, bounds[1:], np.uint32(end_id))
                writer.add(doc_ids[part.first : part.last], nulls[part.first : part.last], np.diff(bounds) + 1, ids)
        n_docs = writer.close()
        store.move(f"{path}/{draft}", f"{path}/{name}")
        yield pa.RecordBatch.from_pylist([{"part": number, "file": f"{folder}/{name}", "n_docs": n_docs, "n_ids": writer.n_ids}])

    files = cut_lineage(ordered.mapInArrow(run, "part long, file string, n_docs long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return files.join(starts, "part").select("file", "start", "n_docs", "n_ids")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in ``files``, decoded from them.

    ``files`` needs the columns ``file`` and ``start``. ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, start in zip(*(c.to_pylist() for c in batch.columns)):
                source = TokenFile(url)
                ends = np.cumsum(source.lengths)
                at = 0
                while at < len(ends):
                    first = int(ends[at] - source.lengths[at])
                    to = max(at + 1, int(np.searchsorted(ends, first + CHUNK, "right")))
                    ids = source.read(first, int(ends[to - 1])).astype("<u4")
                    offsets = np.append(0, 4 * (ends[at:to] - first)).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                    lengths = source.lengths[at:to]
                    yield pa.RecordBatch.from_arrays([pa.array(source.doc_ids[at:to], mask=source.nulls[at:to]), pa.array(start + ends[at:to] - lengths), pa.array(lengths), column], names=["doc_id", "start", "n_tokens", "ids"])
                    at = to

    # One task for each file: a short list of names would otherwise end up in a single partition.
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
