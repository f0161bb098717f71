"""Language identification with a string kernel.

Two texts are alike in proportion to the n-grams that occur in both: for each
n, the number of shared distinct byte n-grams over the geometric mean of both
numbers, summed over several n (a blended spectrum of presence kernels). Kernel
ridge regression, one language against the rest, is fitted on a bounded sample
with a bounded set of landmark texts (the Nyström method). As the kernel is a
product of presence vectors, landmarks and weights fold into one matrix, and
whole batches of texts are scored by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanforge.llm.arrays import TextSlice, text_slices
from spanforge.session import ship_package

ORDERS = (2, 3, 4)
#: n-grams of each order are hashed to this many bits.
GRAM_BITS = 14
ROWS_AT_ONCE = 64
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True


def _presence(part: TextSlice) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows: which hashed n-grams occur in each text, as (first row, rows x orders x grams)."""
    for row in range(0, len(part), ROWS_AT_ONCE):
        to = min(row + ROWS_AT_ONCE, len(part))
        base = part.offsets[row]
        data = _LOWER[part.data[base : part.offsets[to]]].astype(np.uint32)
        ends = part.offsets[row + 1 : to + 1] - base
        lengths = np.diff(part.offsets[row : to + 1])
        owner = np.repeat(np.arange(to - row, dtype=np.int64) * (len(ORDERS) << GRAM_BITS), lengths)
        inside = np.repeat(ends, lengths) - np.arange(len(data))
        seen = np.zeros((to - row) * (len(ORDERS) << GRAM_BITS), bool)
        for k, order in enumerate(ORDERS):
            n = max(0, len(data) - order + 1)
            gram = np.zeros(n, np.uint32)
            for i in range(order):
                gram = (gram << np.uint32(8)) | data[i : i + n]
            cell = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
            whole = inside[:n] >= order
            seen[(owner[:n] + (k << GRAM_BITS) + cell)[whole]] = True
        yield row, seen.reshape(to - row, len(ORDERS), 1 << GRAM_BITS)


def _normalised(seen: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that a plain product gives the kernel."""
    size = np.maximum(seen.sum(axis=2, keepdims=True), 1)
    return (seen / np.sqrt(size * len(ORDERS))).astype(np.float32).reshape(len(seen), -1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of each n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray

    def score(self, seen: np.ndarray) -> np.ndarray:
        """Rows by languages: about 1 for the language of a text and 0 for others."""
        grams = 1 << GRAM_BITS
        total = np.zeros((len(seen), len(self.languages)), np.float32)
        for k in range(len(ORDERS)):
            here = seen[:, k]
            size = np.maximum(here.sum(axis=1, keepdims=True), 1) * len(ORDERS)
            total += here.astype(np.float32) @ self.weights[k * grams : (k + 1) * grams] / np.sqrt(size)
        return total


def _sample(docs: DataFrame, label_col: str, id_col: str, text_col: str, per_language: int, most: int) -> tuple[list[str], np.ndarray]:
    """Labels and presence rows of the rows with the smallest id hashes of each language."""
    ship_package(docs.sparkSession)
    order = F.xxhash64(F.col(id_col).cast("string"))
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    rank = F.row_number().over(Window.partitionBy("_label").orderBy("_order"))
    keys = labelled.select(F.col(label_col).cast("string").alias("_label"), order.alias("_order")).withColumn("_rank", rank).where(F.col("_rank") <= per_language)
    keys = keys.orderBy("_rank", "_label").limit(most).select("_order").distinct()
    # At most `most` hashes: small enough to send to every task.
    rows = labelled.select(order.alias("_order"), F.col(label_col).cast("string").alias("_label"), F.col(text_col).cast("string").alias("_text")).join(F.broadcast(keys), "_order")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(seen.reshape(len(seen), -1), axis=1) for part in text_slices(batch.column(2)) for _, seen in _presence(part)]
            if packed:
                yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array([row.tobytes() for block in packed for row in block], pa.binary())], names=["label", "order", "seen"])

    found = rows.mapInArrow(run, "label string, order long, seen binary").orderBy("order", "label", "seen").limit(2 * most).collect()
    seen = np.frombuffer(b"".join(r["seen"] for r in found), np.uint8).reshape(len(found), (len(ORDERS) << GRAM_BITS) // 8)
    return [r["label"] for r in found], seen


def train(docs: DataFrame, label_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", per_language: int = 250, most: int = 4000, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each language and ``most`` rows in all.

    Rows without label, text or id are left out. Without any row the model knows
    no language.
    """
    labels, packed = _sample(docs.where(F.col(id_col).isNotNull()), label_col, id_col, text_col, per_language, most)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((len(ORDERS) << GRAM_BITS, 0), np.float32))

    def rows(which: np.ndarray) -> np.ndarray:
        return _normalised(np.unpackbits(packed[which], axis=1).astype(bool).reshape(len(which), len(ORDERS), -1))

    kinds = np.array([languages.index(x) for x in labels])
    turn = np.zeros(len(kinds), np.int64)  # how many rows of its language come before
    for k in range(len(languages)):
        turn[kinds == k] = np.arange(int((kinds == k).sum()))
    anchors = rows(np.argsort(turn, kind="stable")[:landmarks])
    value, vector = np.linalg.eigh((anchors @ anchors.T).astype(np.float64))
    keep = value > value[-1] * 1e-6
    whiten = vector[:, keep] / np.sqrt(value[keep])
    features = np.concatenate([rows(np.arange(at, min(at + 256, len(kinds)))) @ anchors.T for at in range(0, len(kinds), 256)]) @ whiten
    target = np.eye(len(languages))[kinds]
    weight = 1 / np.maximum(np.bincount(kinds, minlength=len(languages)), 1)[kinds]  # languages count alike
    gram = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (target * weight[:, None]))
    return LanguageModel(languages, (anchors.T @ (whiten @ solved)).astype(np.float32))


def _has_letter(part: TextSlice) -> np.ndarray:
    """Whether each text has a letter of any script."""
    letters = np.concatenate([[0], np.cumsum(_LETTER[_LOWER[part.data]])])[part.offsets]
    found = np.diff(letters) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in part.text(i).decode("utf-8"))
    return found


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of every row from its whole text.

    ``score`` is the model's value for the chosen language, held between 0 and 1.
    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts if the model knows no language.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x 200 kB
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            chosen, scores = [], []
            for part in text_slices(batch.column(1)):
                known = _has_letter(part) & bool(model.languages)
                for row, seen in _presence(part):
                    score = np.zeros((len(seen), 1), np.float32) if not model.languages else model.score(seen)
                    here = known[row : row + len(seen)]
                    chosen.append(np.where(here, score.argmax(axis=1), len(names) - 1))
                    scores.append(np.where(here, np.clip(score.max(axis=1), 0, 1), 0))
            if chosen:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[np.concatenate(chosen)], pa.string()), pa.array(np.concatenate(scores).astype(np.float64))], names=[id_col, "lang_pred", "score"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")
