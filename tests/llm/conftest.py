import os

import pytest

#: Rows with odd cases: nulls, empty texts, repeats, ties, other scripts. All made up for the tests.
PROSE = " ".join(f"word{i}" for i in range(60))
ODD = [
    (None, PROSE),
    (1, PROSE),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "a  " + PROSE + "\n b"),
    (6, "The of."),
    (6, "The of."),
    (7, PROSE[:200] + " zzz " + PROSE[60:]),
    (7, PROSE + " " + PROSE),
    (8, "a" * 350),
    (9, "日本語 текст é ß " * 30),
    (10, "no end\nno end\nx y z x y z"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows, with further columns whose names clash with those of results."""
    rows = [(i, t, "en", 0, 1) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start long, shard int")


@pytest.fixture(scope="session")
def docs(spark, data_root, odd_docs):
    """Some generated documents and the odd rows."""
    given = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return given.select("doc_id", "text").union(odd_docs.select(odd_docs.doc_id + 100_000, "text")).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
