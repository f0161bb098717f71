"""Results do not depend on session settings: time zone, or how maps treat repeated keys."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spanforge.functions import columns, trees
from spanforge.operators import rollups
from spanforge.sources import ingest_rules, prometheus

from .rows import tables_of

PLAIN = {"spark.sql.session.timeZone": "Asia/Kolkata", "spark.sql.mapKeyDedupPolicy": "EXCEPTION"}


@pytest.fixture
def plain(spark):
    before = {k: spark.conf.get(k) for k in PLAIN}
    for key, value in PLAIN.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("query", [ prometheus.ingest_prometheus_scrapes])
def test_exports_with_repeated_keys(plain, data_root, query):
    assert query(plain, os.path.join(data_root, "sf0.01")).count() > 0


def test_hours_are_utc_hours(plain, data_root):
    hours = rollups.logs_aggregates_hourly(plain, os.path.join(data_root, "sf0.001")).select(F.unix_micros("Hour").alias("h"))
    assert hours.where("h % 3600000000 <> 0").count() == 0


def test_last_value_of_a_key_stays(plain):
    entries = plain.sql("select array(struct('a' key, '1' value), struct('b' key, '2' value), struct('a' key, '3' value)) e")
    assert entries.select(columns.last_wins(F.col("e"))).first()[0] == {"a": "3", "b": "2"}


def test_sampling_thresholds(spark, data_root):
    states = {"a": "ot=th:ffffffffffffff", "b": "ot=th:8", "c": "ot=th:f", "d": "", "e": "ot=rv:1;th:8,x=1"}
    rows = [{"SpanId": k, "TraceId": "f" * 32, "TraceState": s} for k, s in states.items()]
    rows.append({"SpanId": "f", "TraceId": "", "TraceState": "ot=th:8"})
    rows.append({"SpanId": "g", "TraceId": "f" * 32, "SpanAttributes": {"SampleRate": "3"}})
    t = tables_of(spark, data_root, spans=rows)
    weight = {r[0]: r[1] for r in t.spans.select("SpanId", columns.sample_rate()).collect()}
    assert weight == {"a": float(16**14), "b": 2.0, "c": 16.0, "d": 1.0, "e": 2.0, "f": 2.0, "g": 3.0}
    kept = {r.SpanId: (r.SampleRate, r.TraceState) for r in ingest_rules.trace_consistent_sampling(spark, t, 4).collect()}
    assert kept["b"] == (4.0, "ot=th:c") and kept["c"] == (16.0, "ot=th:f") and kept["d"] == (4.0, "ot=th:c")
    assert kept["e"] == (4.0, "ot=rv:1;th:c,x=1") and kept["f"] == (2.0, "ot=th:8") and kept["g"][0] == 12.0


def trace(*spans):
    """Spans as (id, parent, service, start, duration, status)."""
    rows = [{"OrgId": "o", "TraceId": "t", "SpanId": s, "ParentSpanId": p, "ServiceName": v, "StartUs": a, "DurationUs": d, "DurationMs": d / 1000, "StatusCode": c} for s, p, v, a, d, c in spans]
    return pd.DataFrame(rows)


def test_skew_moves_the_subtree_and_keeps_one_clock():
    spans = trace(("a", "", "web", 0, 100, ""), ("b", "a", "api", 500, 40, ""), ("c", "b", "api", 510, 10, ""), ("d", "a", "web", 900, 10, ""))
    got = trees.clock_skew(spans).set_index("SpanId")
    assert got.AdjustedStartUs.to_dict() == {"a": 0, "b": 30, "c": 40, "d": 900} and got.Corrected.sum() == 1


def test_overview_stays_within_its_budget():
    chain = [(f"s{i}", f"s{i - 1}" if i else "", "api", i, 1000 - i, "Error" if i in (2, 90) else "") for i in range(100)]
    got = trees.overview_budget(trace(*chain), 10)
    assert len(got) <= 10 and {"s0", "s1", "s2"} <= set(got.SpanId) and got.Truncated.all()
    assert len(trees.overview_budget(trace(*chain[:5]), 10)) == 5
