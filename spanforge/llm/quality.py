"""Quality rules that clean line by line before they judge the document.

Each line is tested alone: for symbols between the words, for capitals, for
repeats, for navigation and for boilerplate. Failing lines are removed. A
document is rejected when it loses too much of its text that way, or when it
fails one of two basic tests on the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.llm.arrays import LOWER, RangeHash, TextSlice, content_hashes, mix, seen_before, text_slices, words_of
from spanforge.session import ship_package

#: Phrases of cookie banners, page footers and prompts to act; matched in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_LETTER = _UPPER | _table(bytes(range(97, 123)))
#: Bytes that begin a character.
_FIRST = (np.arange(256) & 0xC0) != 0x80
#: ASCII ends of a sentence or a quotation. Other scripts' marks are not ASCII and pass too.
_END = _table(b".!?:;)\"'") | ~_table(bytes(range(128)))


@dataclass(frozen=True)
class LineRules:
    """Limits of the line tests and of the text a document may lose."""

    symbols_per_word: float = 0.2
    upper_share: float = 0.6
    nav_words: int = 4
    distinct_share: float = 0.3
    long_line: int = 10
    lost_share: float = 0.3


def _sums(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[borders])


def measure(part: TextSlice, rules: LineRules) -> dict[str, np.ndarray]:
    """All counts and verdicts per text, and which lines stay (``line_kept`` with ``line_borders``)."""
    data, docs = part.data, np.arange(len(part))
    words = words_of(part)
    n_words = words.counts()
    word_doc = np.repeat(docs, n_words)
    hashes = content_hashes(data, words.starts, words.ends)
    solid = np.zeros(len(data) + 1, np.int64)
    np.add.at(solid, words.starts, 1)
    np.add.at(solid, words.ends, -1)
    word_char = (np.cumsum(solid)[:-1] > 0) & _FIRST[data]

    # Words inside any three-word window that occurs twice in the text.
    three = RangeHash(hashes).windows(3)
    whole = word_doc[2:] == word_doc[: len(three)]
    at = np.flatnonzero(whole)
    _, which, times = np.unique(mix(three[at] ^ mix(word_doc[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    covered = np.zeros(len(words) + 1, bool)
    for i in range(3):
        covered[again + i] = True
    repeated = _sums(covered[:-1], words.first)

    # A line feed ends its line; a text without words has lines, but none that count.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(part.offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    borders = np.append(line_starts, len(data)) if len(line_starts) else np.zeros(1, np.int64)
    line_ends = borders[1:]
    line_doc = np.searchsorted(part.offsets, line_starts, "right") - 1
    text_ends = line_ends - (data[line_ends - 1] == 10)
    line_first = np.searchsorted(words.starts, borders)
    line_words = np.diff(line_first)
    has = line_words > 0
    key = mix(content_hashes(data, line_starts, text_ends) ^ mix(line_doc.astype(np.uint64)))
    duplicate = np.zeros(len(key), bool)
    duplicate[has] = seen_before(key[has])

    symbols, letters = _sums(_SYMBOL[data], borders), _sums(_LETTER[data], borders)
    last = data[words.ends[np.maximum(line_first[1:] - 1, 0)] - 1] if len(words) else np.zeros(len(has), np.uint8)
    word_line = np.repeat(np.arange(len(has)), line_words)
    distinct = np.bincount(word_line[~seen_before(mix(hashes ^ mix(word_line.astype(np.uint64))))], minlength=len(has))
    fails = duplicate | (symbols > rules.symbols_per_word * line_words)
    fails |= (line_words >= 3) & (_sums(_UPPER[data], borders) > rules.upper_share * np.maximum(letters, 1))
    fails |= ~_END[last] & (line_words <= rules.nav_words)
    fails |= (line_words >= rules.long_line) & (distinct < rules.distinct_share * line_words)
    # A line feed between the texts keeps phrases from spanning two of them.
    inner = part.offsets[1:-1]
    apart = np.insert(LOWER[data], inner, 10).tobytes()
    phrases = np.fromiter((m.start() for m in _BOILERPLATE.finditer(apart)), np.int64)
    phrases -= np.searchsorted(inner + np.arange(1, len(part)), phrases, "right")
    fails[np.searchsorted(line_starts, phrases, "right") - 1] = True
    fails &= has

    chars = _sums(word_char, part.offsets)
    lost = np.bincount(line_doc[fails], weights=_sums(word_char, borders)[fails], minlength=len(part)).astype(np.int64)
    base_failed = (n_words < 50) | (100 * repeated > 50 * n_words)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": _sums(_SYMBOL[data], part.offsets),
        "n_dup_lines": np.bincount(line_doc[duplicate], minlength=len(part)),
        "n_repeat_words": repeated,
        "lost_chars": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= rules.lost_share * chars),
        "line_kept": ~fails,
        "line_borders": borders,
    }


def _clean(part: TextSlice, found: dict[str, np.ndarray]) -> pa.Array:
    """The texts without their failing lines."""
    stays = np.repeat(found["line_kept"], np.diff(found["line_borders"]))
    ends = np.concatenate([[0], np.cumsum(stays)])[part.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(part.data[stays])]).cast(pa.string())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars")
VERDICTS = ("base_failed", "kept")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the counts of the whole text, the verdicts, and the cleaned text.

    ``word_chars`` counts characters in words, ``n_symbols`` characters that are
    symbols, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words inside three-word windows that occur twice or more,
    ``lost_chars`` word characters on removed lines. ``base_failed`` holds below
    50 words or when over half the words repeat. Null and empty texts have no
    words, so they are not kept.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = measure(part, rules)
                columns = {id_col: batch.column(0).slice(part.first, len(part))}
                columns |= {c: pa.array(found[c].astype(np.int64)) for c in COUNTS} | {c: pa.array(found[c]) for c in VERDICTS}
                if with_text:
                    columns["clean_text"] = _clean(part, found)
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, " + ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} boolean" for c in VERDICTS)])
    return rows.mapInArrow(run, schema + (", clean_text string" if with_text else ""))
