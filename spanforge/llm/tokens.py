"""Token ids of whole texts with a tokenizer file, fast on repeated words."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from spanforge.llm.arrays import TextSlice, content_hashes

#: Distinct text pieces whose ids a worker remembers; beyond it, it starts anew.
REMEMBERED = 1 << 21
#: New pieces that are encoded as one string.
JOINED = 256

_PLAIN = np.zeros(256, bool)
_PLAIN[0x21:0x7F] = True
#: First bytes of two-byte characters that are never white space.
_LEAD = np.zeros(256, bool)
_LEAD[0xC3:0xE0] = True


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _pieces(part: TextSlice) -> np.ndarray:
    """Borders at which the texts can be cut without changing their ids.

    A byte-level pre-tokenizer always starts a new token at a single blank
    between two characters that are not white space, and on both sides of such
    a line feed. Other white space is left inside a piece.
    """
    data = part.data
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[part.offsets] = True
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at > 1) & (at < n - 1)]
    before, after = data[at - 1], data[at + 1]
    ok = (_PLAIN[before] | ((before >= 0x80) & _LEAD[data[at - 2]])) & (_PLAIN[after] | _LEAD[after])
    at = at[ok]
    cut[at] = True
    cut[at[data[at] == 0x0A] + 1] = True
    return np.flatnonzero(cut)


class TokenEncoder:
    """Encodes slices of texts with a byte-level tokenizer; equal pieces of text are encoded once."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # A byte-level vocabulary spells each byte as one character.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._slot = np.zeros(0, np.int64)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces. Those that can follow each other are joined for speed and told apart by their bytes."""
        free = (ends - starts > 1) & (data[starts] == 0x20)
        last, second = data[ends - 1], data[np.minimum(starts + 1, len(data) - 1)]
        free &= (_PLAIN[second] | _LEAD[second]) & (_PLAIN[last] | ((last >= 0x80) & _LEAD[data[np.maximum(ends - 2, 0)]]))
        order = np.argsort(~free, kind="stable")
        keys, starts, ends = keys[order], starts[order], ends[order]
        flat, n_free = data.tobytes(), int(free.sum())
        pieces = [flat[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        texts = [b"".join(pieces[i : min(i + JOINED, n_free)]) for i in range(0, n_free, JOINED)] + pieces[n_free:]
        found = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)]
        ids = np.concatenate(found)
        ends_in_bytes = np.cumsum(self._bytes[ids])
        borders = np.append(0, np.searchsorted(ends_in_bytes, np.cumsum(ends - starts)) + 1)
        slots = len(self._start) + np.arange(len(keys))
        self._start = np.append(self._start, len(self._ids) + borders[:-1])
        self._length = np.append(self._length, np.diff(borders))
        self._ids = np.append(self._ids, ids)
        order = np.argsort(keys)
        at = np.searchsorted(self._known, keys[order])
        self._known = np.insert(self._known, at, keys[order])
        self._slot = np.insert(self._slot, at, slots[order])

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the border of each text among them."""
        if len(self._known) > REMEMBERED:
            self._forget()
        borders = _pieces(part)
        starts, ends = borders[:-1], borders[1:]
        keys, sample, which = np.unique(content_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != keys[inside]
        if new.any():
            self._learn(keys[new], part.data, starts[sample[new]], ends[sample[new]])
            at = np.searchsorted(self._known, keys)
        slot = self._slot[at][which] if len(keys) else np.zeros(0, np.int64)
        lengths = self._length[slot]
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._start[slot] - done[:-1], lengths) + np.arange(done[-1])]
        return ids, done[np.searchsorted(borders, part.offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per file and Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(path)
