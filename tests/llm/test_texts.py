"""Texts that are long, crafted, or side by side with others."""

import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from spanforge.llm import quality, secrets
from spanforge.llm.arrays import RangeHash, content_hashes, text_slices, words_of
from spanforge.llm.tokens import TokenEncoder, default_tokenizer


def mirrored(n):
    """Two different texts of two letters on which sums of powers modulo 2**64 agree."""
    bits = [bin(i).count("1") % 2 for i in range(n)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_crafted_texts_keep_their_own_ids():
    texts = list(mirrored(2048)) * 2
    part = next(text_slices(pa.array(texts)))
    hashes = content_hashes(part.data, part.offsets[:-1], part.offsets[1:])
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]
    encoder = TokenEncoder(default_tokenizer())
    ids, borders = encoder.encode(part)
    for i, text in enumerate(texts):
        assert ids[borders[i] : borders[i + 1]].tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_a_large_slice_are_hashed_in_little_memory():
    part = next(text_slices(pa.array([" ".join(map(str, range(k, k + 3000))) for k in range(0, 900_000, 3000)]), 1 << 23))
    words = words_of(part)
    tracemalloc.start()
    hashes = content_hashes(part.data, words.starts, words.ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (hashes == RangeHash(part.data).of(words.starts, words.ends)).all()
    assert peak < 8 * len(part.data)


def test_verdicts_do_not_depend_on_neighbours(spark):
    body = " ".join(f"plain{i}" for i in range(70)) + ". "
    texts = [body + "click ", "here " + body, body + "click here", "é" + body + "privacy policy", body]
    alone = [quality.measure(next(text_slices(pa.array([t]))), quality.LineRules()) for t in texts]
    together = quality.measure(next(text_slices(pa.array(texts))), quality.LineRules())
    for name in (*quality.COUNTS, *quality.VERDICTS):
        assert together[name].tolist() == [a[name][0] for a in alone]
    assert together["kept"].tolist() == [True, True, False, False, True]


def test_long_strings_are_searched_in_linear_time(spark):
    # Random strings made up for the test, one long enough to overflow a stack or take hours in quadratic time.
    rng = random.Random(1)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=100_000))
    texts = [f"image {key} end", "part/" * 30_000, "some-words-" * 15_000, "HelloWorld" * 10_000]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).select("i", F.col("secrets")).collect()
    assert {r.i: [(s.start, s.end) for s in r.secrets] for r in found} == {0: [(6, 100_006)], 1: [], 2: [], 3: []}
