"""Conversation tries, similarity joins and ranked search against brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanforge.llm import jaccard, lexical, queries, tries
from spanforge.sources.tables import Tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def trie_of(turns, present):
    """Every opening with its values, one by one."""
    members = {(): sorted(present)}
    for c in sorted(turns):
        for d in range(1, len(turns[c]) + 1):
            members.setdefault(tuple(turns[c][:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [k for k in members if k[: len(node)] == node]
        children = {k for k in below if len(k) == len(node) + 1}
        leaves = sum(1 for k in below if not any(x[: len(k)] == k and len(x) > len(k) for x in below))
        saved = sum((len(members[k]) - 1) * len(WORD.findall(k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c in own if len(turns.get(c, ())) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rebuilt(rows):
    said = {}
    for c, turn, role, text in rows:
        said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(own)] for c, own in said.items()}
    out = {}
    for c, own in said.items():
        h = zlib.crc32(str(c).encode()) % 4
        out[c] = said.get(c - c % 20, [])[:h] + own[h:]
    return out


CHAT = "conv_id long, turn long, role string, text string"


def test_conversation_trie_matches_brute_force(spark):
    # Made-up chats: few different texts, so that many openings are shared.
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi there", "", None, "a b  c"])) for c in range(5, 75) for t in range(rng.randint(1, 5))]
    rows += [(c, None, "user", "odd") for c in (7, 7, 61)] + rows[:9]
    chats = spark.createDataFrame(rows, CHAT)
    got = sorted(map(tuple, queries.conversation_trie(spark, Tables(spark, None, {"conversations": chats})).collect()), key=str)
    turns = rebuilt(rows)
    assert got == trie_of(turns, set(turns))


@pytest.mark.parametrize("band", [2, 3])
def test_deep_trie_rolls_up_over_bands(spark, band):
    rng = random.Random(band)
    rows = [(c, t, "user", f"t{t if c % 3 else min(t, c)}") for c in range(12) for t in range(rng.randint(6, 17))]
    turns = tries.numbered_turns(spark.createDataFrame(rows, CHAT))
    got = tries.prefix_trie(turns, turns.where("n = 1").select("conv_id"), band)
    said = {c: [(r, x) for i, _, r, x in sorted(rows) if i == c] for c in range(12)}
    assert sorted(map(tuple, got.collect()), key=str) == trie_of(said, set(said))


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([(None, 1, "user", "hi")], CHAT)
    assert queries.conversation_trie(spark, Tables(spark, None, {"conversations": none})).count() == 0


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def groups_of(rows, percent):
    sets = [shingles(t) for _, t in rows]
    order = [math.inf if i is None else i for i, _ in rows]
    near = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b) and b] or [i] for i, a in enumerate(sets)]
    label = list(order)
    while (low := [min(label[j] for j in own) for own in near]) != label:
        label = low
    return sorted(((i, len(s), None if c == math.inf else c) for (i, _), s, c in zip(rows, sets, label)), key=str)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_similar_documents_match_all_pairs(spark, docs, no_docs, monkeypatch):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = [edited(rng, base, rng.randint(0, 9)) for _ in range(150)]  # similarities on both sides of the limit
    texts += ["x x x x", "x x x x x x", "X x x x x", "one two", "One two", "one"] + [" ".join(base[: 70 + i]) for i in range(0, 60, 3)]
    near = spark.createDataFrame([(i + 500_000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    both = docs.union(near).union(spark.createDataFrame([(None, "one two"), (None, "only here"), (None, None)], near.schema))
    monkeypatch.setattr(jaccard, "SHINGLES_AT_ONCE", 5000)
    got = jaccard.similar_documents(both.withColumn("n", F.lit("clash")), 4, 85).collect()
    assert sorted(map(tuple, got), key=str) == groups_of([tuple(r) for r in both.collect()], 85)
    assert jaccard.similar_documents(no_docs, 4, 85).count() == 0


def test_frequent_shingles_lose_no_link(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = list(enumerate(sorted({edited(rng, base, rng.randint(0, 8)) for _ in range(120)})))
    sets = jaccard._sets_of(spark.createDataFrame(rows, "id long, text string"), 4)
    for frequent in (5, 10**9):
        parts = jaccard.similar_sets(sets, 85, frequent)
        sizes = sorted(r["count"] for r in parts.groupBy("component").count().collect())
        label = Counter(c for *_, c in groups_of(rows, 85))
        assert sizes == sorted(n for n in label.values() if n > 1)


def test_sets_that_share_many_signatures_meet_once(spark):
    rng = random.Random(10)
    rows = [(10 * i + j, edited(rng, [f"w{i}x{k}" for k in range(200)], j)) for i in range(5) for j in range(2 + i % 2)]
    found = jaccard.signatures(jaccard._sets_of(spark.createDataFrame(rows, "id long, text string"), 4), 85)
    members = {}
    for r in jaccard._groups(found).collect():
        members.setdefault(r.signature, set()).add(bytes(r.words))
    groups = Counter(map(frozenset, members.values()))
    assert set(groups.values()) == {1}
    shared = {}
    for r in found.collect():
        shared.setdefault(r.signature, set()).add(bytes(r.words))
    assert set(groups) == {frozenset(s) for s in shared.values() if len(s) > 1}


def ranking(docs, items, most):
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        asked, found = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, bag in bags:
            m = 25 + (75 * bag.total() * n_docs) // n_terms
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, k in asked.items() if t in bag)
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


def test_search_matches_brute_force(spark, docs, no_docs, data_root, monkeypatch):
    given = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select("item_id", "text")
    items = given.union(spark.createDataFrame([(9001, "the OF of"), (9002, None), (9003, ".."), (9004, "日本語 word1 WORD1")], given.schema))
    more = docs.union(spark.createDataFrame([(None, "word1 word2")] + [(i, "word1 x") for i in range(900_000, 900_030)], docs.schema))
    want = ranking([tuple(r) for r in more.collect()], [tuple(r) for r in items.collect()], 10)
    for at_once, cells in ((1 << 20, 1 << 22), (4000, 5000)):
        monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", at_once)
        monkeypatch.setattr(lexical, "CELLS", cells)
        assert sorted(map(tuple, lexical.search(more.withColumn("score", F.lit(1)), items, 10).collect()), key=str) == want
    assert lexical.search(no_docs, items, 10).count() == 0 and lexical.search(docs, items.limit(0), 10).count() == 0


def test_sets_apart_from_a_large_group_need_few_comparisons(spark, monkeypatch):
    # Made-up texts: most differ in up to two places, every fourth in seven. All replacements are shared.
    rng = random.Random(11)
    places = [set(rng.sample(range(2, 200, 4), 7 if i % 4 == 0 else rng.randint(0, 2))) for i in range(240)]
    rows = list(enumerate(sorted({" ".join(f"v{w}" if w in own else f"w{w}" for w in range(200)) for own in places})))
    compared, stored = [], jaccard.stored

    def counted(df, name):
        out = stored(df, name)
        compared.append(out.count() if name == "jaccard-pairs" else 0)
        return out

    monkeypatch.setattr(jaccard, "stored", counted)
    parts = jaccard.similar_sets(jaccard._sets_of(spark.createDataFrame(rows, "id long, text string"), 4), 85)
    sizes = sorted(r["count"] for r in parts.groupBy("component").count().collect())
    assert sizes == sorted(n for n in Counter(c for *_, c in groups_of(rows, 85)).values() if n > 1)
    assert sum(compared) < 10 * len(rows), compared
