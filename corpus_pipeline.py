"""Turn raw documents into packed training sequences.

Five stages run in turn. Each takes what the one before kept, works on all of
it, and its result is written and read again before the next starts:

1. language: documents without a recognised language go;
2. near duplicates: one document of each group stays, the one with the smallest id;
3. benchmark: documents that quote a benchmark item go;
4. secrets: every secret in a text is replaced by a mark;
5. packing: the texts become token sequences of one length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import decontaminate, langid, packing, secrets, simhash
from spanforge.llm.queries import LEAK_WORDS, PACK_END, SEQUENCE_TOKENS, SHINGLE_WORDS, SIMHASH_BITS
from spanforge.llm.sizes import stored
from spanforge.llm.tokens import default_tokenizer
from spanforge.sources.tables import tables


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_row``: the id, missing ones last, and a hash of the text.

    Ids may be null or repeat. Rows that agree in id and text get the same
    verdicts, so the key needs no numbering that a second read could change.
    """
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))


def _judged(docs: DataFrame, verdicts: DataFrame, keep) -> DataFrame:
    """The rows from :func:`_keyed` whose verdict satisfies ``keep``."""
    return docs.join(verdicts.where(keep).select("_row").distinct(), "_row", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: those without text or without letters.

    The languages are learned from the labels in ``docs``. Without any label all
    texts that have a letter stay.
    """
    model = langid.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _keyed(docs)
    found = langid.identify(rows, model, id_col="_row")
    return _judged(rows, found, F.col("lang_pred") != langid.UNKNOWN).drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, by id and then by text hash."""
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, SHINGLE_WORDS, SIMHASH_BITS, id_col="_row")
    return _judged(rows, groups, F.col("_row") == F.col("component_id")).dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    rows = _keyed(docs)
    found = decontaminate.contamination(rows, tables(spark, sf_dir).benchmark, LEAK_WORDS, id_col="_row")
    return _judged(rows, found, F.col("n_hit") == 0).drop("_row")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and measure changed texts anew."""
    found = secrets.find_secrets(docs, spans_col="_secrets")
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences; one row per piece."""
    return packing.pack_documents(docs, default_tokenizer(), SEQUENCE_TOKENS, PACK_END)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every result is kept in the shared folder."""
    docs = tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
