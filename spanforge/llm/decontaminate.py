"""Find benchmark phrases in documents with a positional inverted index.

The index holds a posting (document, position) for every document word that
occurs in the benchmark. A phrase is looked up from its rarest words: their
postings, each moved back by the word's place in the phrase, must name the same
start. What is left is checked against the postings of all words of the phrase.
Everything is DataFrame work; frequent words cost a scan, but no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforge.llm.sizes import hinted, stored

#: What separates words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How many of a phrase's rarest words select the candidates.
PIVOTS = 3


def _split(text: Column) -> Column:
    """The words of a text after one empty string, so that the first word has position 1.

    A text that ends with a separator gives another empty string at the end.
    """
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(F.lit(" "), lower), SEPARATORS, -1)


def benchmark_phrases(items: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every window of ``length`` words, as ``(phrase, words)`` and ``(phrase, item)``.

    A shorter item is one window; an item without words has none.
    """
    words = F.filter(_split(F.col(text_col)), lambda w: w != "")
    rows = items.select(F.col(id_col).cast("string").alias("item"), words.alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - length + 1, F.lit(1)))
    windows = rows.select("item", F.explode(F.transform(starts, lambda i: F.slice("_words", i, length))).alias("words"))
    windows = stored(windows.withColumn("phrase", F.xxhash64("words")).distinct(), "phrases")
    return windows.groupBy("phrase").agg(F.first("words").alias("words")), windows.select("phrase", "item")


@dataclass(frozen=True)
class PositionalIndex:
    """``documents(doc, id, n_words)`` has every input row, ``postings(doc, pos, term)`` its words that were asked for,
    ``terms(term, word, n)`` these words and how often they occur."""

    documents: DataFrame
    postings: DataFrame
    terms: DataFrame


def build_index(docs: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Index the whole texts of ``docs`` for the distinct words in ``words(word)``.

    Each row is a document of its own, also when ids are null or repeat. The
    index is stored in the shared folder.
    """
    # The empty word at position 0 stands for the document itself and is term -1.
    named = words.where("word <> ''").distinct().withColumn("term", F.monotonically_increasing_id())
    terms = stored(named.union(words.sparkSession.createDataFrame([("", -1)], "word string, term long")), "terms")
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), _split(F.col(text_col)).alias("_words"))
    empty_end = ((F.size("_words") > 1) & (F.element_at("_words", -1) == "")).cast("int")
    rows = rows.select("doc", "id", (F.size("_words") - 1 - empty_end).alias("n_words"), "_words")
    spread = rows.select("doc", "id", "n_words", F.posexplode("_words").alias("pos", "word")).where("pos = 0 or word <> ''")
    index = stored(spread.join(hinted(terms), "word").select("doc", "id", "n_words", "pos", "term"), "postings")
    postings = index.where("term >= 0").select("doc", "pos", "term")
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    found = stored(terms.where("term >= 0").join(counts, "term"), "counts")
    return PositionalIndex(index.where("term = -1").select("doc", "id", "n_words"), postings, found)


def _placed_terms(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """``(phrase, size, place, term, rank)`` of the phrases whose words all occur, the rarest word ranked 1."""
    places = phrases.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    whole = Window.partitionBy("phrase")
    known = places.join(index.terms, "word").withColumn("_known", F.count("*").over(whole)).where("_known = size")
    rank = F.row_number().over(whole.orderBy("n", "place"))
    return stored(known.select("phrase", "size", "place", "term", rank.alias("rank")), "places")


def phrase_matches(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """``(doc, start, size, phrase)`` of every place at which a phrase of ``phrases(phrase, words)`` stands."""
    places = _placed_terms(index, phrases)
    start = (F.col("pos") - F.col("place")).alias("start")
    pivots = index.postings.join(hinted(places.where(F.col("rank") <= PIVOTS)), "term").select("doc", start, "phrase", "size", "rank").where("start > 0")
    agree = pivots.groupBy("doc", "start", "phrase", "size").agg(F.count_distinct("rank").alias("n"))
    candidates = stored(agree.where(F.col("n") == F.least("size", F.lit(PIVOTS))).drop("n"), "candidates")
    near = index.postings.join(hinted(candidates.select("doc").distinct()), "doc", "left_semi")
    wanted = candidates.join(hinted(places.select("phrase", "place", "term")), "phrase").select("doc", "start", "phrase", "size", (F.col("start") + F.col("place")).alias("pos"), "term")
    met = wanted.join(near, ["doc", "pos", "term"])
    return met.groupBy("doc", "start", "size", "phrase").agg(F.count("*").alias("n")).where("n = size").drop("n")


def proximity_matches(index: PositionalIndex, phrases: DataFrame, within: int) -> DataFrame:
    """``(doc, phrase)`` where the rarest words of a phrase stand, in any order, at most ``within`` words from the rarest of them."""
    places = _placed_terms(index, phrases)
    chosen = places.where(F.col("rank") <= PIVOTS)
    hits = index.postings.join(hinted(chosen), "term").select("doc", "phrase", "size", "rank", "pos", F.floor(F.col("pos") / within).alias("cell"))
    first = hits.where("rank = 1").select("doc", "phrase", "size", F.col("pos").alias("at"), F.explode(F.array(F.col("cell") - 1, "cell", F.col("cell") + 1)).alias("cell"))
    others = hits.where("rank > 1").select("doc", "phrase", "cell", "rank", "pos").join(first, ["doc", "phrase", "cell"]).where(F.abs(F.col("pos") - F.col("at")) <= within)
    together = others.groupBy("doc", "phrase", "size", "at").agg(F.count_distinct("rank").alias("n")).where(F.col("n") + 1 == F.least("size", F.lit(PIVOTS)))
    alone = hits.where("rank = 1 and size = 1")
    return together.select("doc", "phrase").union(alone.select("doc", "phrase")).distinct()


def contamination(docs: DataFrame, items: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_hit, items)`` of every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window of
    ``length`` words, ``items`` lists the benchmark items that such windows
    belong to, sorted as strings. A null or empty text has no words. Repeated
    rows stay repeated.
    """
    phrases, owners = benchmark_phrases(items, length, item_id_col, item_text_col)
    index = build_index(docs, phrases.select(F.explode("words").alias("word")), id_col, text_col)
    matches = stored(phrase_matches(index, phrases), "matches")
    covered = matches.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("pos")).distinct()
    hit = covered.groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = matches.select("doc", "phrase").distinct().join(hinted(owners), "phrase").groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = index.documents.join(hit.join(named, "doc"), "doc", "left")
    return found.select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
