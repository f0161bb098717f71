"""The corpus operators applied to the ``documents`` table with production settings.

Each function takes ``(spark, folder)``, reads whole tables and returns one row
per document, or per piece of a document, with digests of what the operator made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import decontaminate, jaccard, langid, lexical, packing, quality, secrets, sharding, simhash, substrings, suffixes, tokenfiles, tries
from spanforge.llm.sizes import stored
from spanforge.llm.tokens import default_tokenizer
from spanforge.session import scratch_dir
from spanforge.sources.tables import tables

SHARDS = 40
#: Near duplicates: words in a shingle, and the most bits that two fingerprints may differ in.
SHINGLE_WORDS, SIMHASH_BITS = 4, 4
#: Consecutive benchmark words that count as a leak.
LEAK_WORDS = 10
SEQUENCE_TOKENS = 2048
#: The shortest repeats that are removed.
REPEAT_WORDS, REPEAT_BYTES = 13, 100
PACK_END, FILE_END = 1, 2
#: Conversations whose ids share a twentyfold opened with the same up to three turns.
SAME_OPENING, OPENING_TURNS = 20, 3
#: Words in an n-gram, and the share of n-grams in percent that similar documents have in common.
NGRAM_WORDS, NGRAM_PERCENT = 4, 85
#: Search hits for each benchmark item.
HITS = 10


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sharded_documents(spark: SparkSession, source) -> DataFrame:
    """Uniform shuffle of all documents into shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = tables(spark, source).documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_to_shards(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, source) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(tables(spark, source).documents, SHINGLE_WORDS, SIMHASH_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, source) -> DataFrame:
    """What each document keeps when passages of earlier documents are removed."""
    return substrings.drop_repeated_passages(tables(spark, source).documents, REPEAT_WORDS, with_text=False)


def documents_without_repeated_bytes(spark: SparkSession, source) -> DataFrame:
    """What each document keeps when strings that stand earlier in the corpus are removed."""
    return suffixes.drop_repeated_bytes(tables(spark, source).documents, REPEAT_BYTES, with_text=False)


def document_quality(spark: SparkSession, source) -> DataFrame:
    """Line-first quality counts and verdict of every document."""
    return quality.clean_lines(tables(spark, source).documents, with_text=False)


def benchmark_leaks(spark: SparkSession, source) -> DataFrame:
    """Words of every document that lie in benchmark phrases, and the items they come from."""
    data = tables(spark, source)
    found = decontaminate.contamination(data.documents, data.benchmark, LEAK_WORDS)
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, source) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = tables(spark, source).documents
    model = langid.train(docs.where(~held_out(F.col("doc_id"))))
    found = langid.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, source) -> DataFrame:
    """All documents as token pieces, packed into training sequences."""
    pieces = packing.pack_documents(tables(spark, source).documents, default_tokenizer(), SEQUENCE_TOKENS, PACK_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, source) -> DataFrame:
    """Write all documents to token files in id order, and describe each as read back from them."""
    files = tokenfiles.write_token_files(tables(spark, source).documents, scratch_dir(spark, "token-files"), default_tokenizer(), FILE_END)
    return tokenfiles.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, source) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(tables(spark, source).documents.select("doc_id", "text")).select("doc_id", "secrets")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    digest = F.sha2(secrets.spans_text(base).cast("binary"), 256)
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), digest.alias("base_sha256"), secrets.spans_text(F.col("secrets")).alias("spans"))


def conversation_trie(spark: SparkSession, source) -> DataFrame:
    """Prefix trie of all conversations after those of a group share their opening turns."""
    turns = stored(tries.numbered_turns(tables(spark, source).conversations), "conversation-turns")
    shared = F.crc32(F.col("conv_id").cast("string")) % (OPENING_TURNS + 1)
    rebuilt = tries.share_openings(turns, SAME_OPENING, shared, OPENING_TURNS)
    return tries.prefix_trie(rebuilt, turns.where("n = 1").select("conv_id"))


def similar_documents(spark: SparkSession, source) -> DataFrame:
    """Number of n-grams of every document, and its group of similar ones."""
    return jaccard.similar_documents(tables(spark, source).documents, NGRAM_WORDS, NGRAM_PERCENT)


def benchmark_search(spark: SparkSession, source) -> DataFrame:
    """The documents that fit each benchmark item best."""
    data = tables(spark, source)
    found = lexical.search(data.documents, data.benchmark, HITS)
    return found.select("item_id", "rank", "doc_id", "score")
