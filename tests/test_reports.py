"""Service diagnosis, stored counter rates and error issues over several passes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from spanforge.functions.sketch import interpolated_quantile
from spanforge.operators import diagnosis, metrics, releases
from spanforge.plans import error_ticks, rollup_tables

from .compare import assert_same
from .rows import tables_of, ts

THROWN = {"StatusCode": "Error", "EventsName": ["exception"], "EventsAttributes": [{"exception.type": "Boom"}]}


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="reports-test-")


def test_interpolated_quantiles(spark):
    groups = {"one": [7], "two": [10, 20], "ties": [5] * 40 + [6], "zeros": [0, -3, 0, 9], "wide": [i**3 for i in range(1, 101)]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs] + [("one", None)], "k string, v long")
    for q in (0.0, 0.5, 0.95, 1.0):
        got = {r["k"]: r["x"] for r in interpolated_quantile(rows, ["k"], "v", q, "x").collect()}
        for k, values in groups.items():
            place, values = (len(values) - 1) * q, sorted(values)
            low = int(place)
            high = min(low + 1, len(values) - 1)
            assert got[k] == pytest.approx(values[low] + (values[high] - values[low]) * (place - low))


def test_release_brings_new_errors_and_slower_answers(spark, data_root):
    def span(release, second, ms=1, **more):
        return {"ResourceAttributes": {"deployment.commit_sha": release}, "Timestamp": ts(second), "Duration": ms * 1_000_000, **more}

    inner = {"SpanKind": "Internal", "ParentSpanId": "p"}
    spans = [span("a", 0), span("a", 1, **{**THROWN, "EventsAttributes": [{"exception.type": "Old"}]}), span("b", 2, 9), span("b", 3, 9, **inner, **THROWN), span("c", 4, 9, **THROWN), span("", 5, 99), span("lost", 1, **inner, **THROWN)]
    got = {r["Release"]: r for r in releases.release_regressions(spark, tables_of(spark, data_root, spans=spans)).collect()}
    assert {k: (r["PreviousRelease"], r["LatencyUp"], r["ErrorRateUp"], r["NewErrorTypes"]) for k, r in got.items()} == {
        "a": (None, False, False, []), "b": ("a", True, False, ["Boom"]), "c": ("b", False, False, []),
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_counter_rates_equal_those_of_raw_points(spark, data_root, folder, name):
    source = os.path.join(data_root, name)
    want = metrics.metrics_rate(spark, source, 3600).toPandas()
    for _ in range(2):
        got = rollup_tables.counter_rates_hourly(spark, source, store=folder).toPandas()
        assert_same(got, want, ["OrgId", "MetricName", "ServiceName", "Bucket"])
    assert len(want) > 0


def test_error_issues_count_late_errors_once(spark, data_root, folder):
    def found(*spans):
        data = tables_of(spark, data_root, spans=[{"SpanId": str(i), **THROWN, **s} for i, s in enumerate(spans)])
        return {r["Services"][0]: (r["Count"], r["Status"], r["Ticks"]) for r in error_ticks.error_issue_tick(spark, data, store=folder).collect()}

    first, later, late = {"ServiceName": "a"}, {"ServiceName": "b", "Timestamp": ts(9000)}, {"ServiceName": "a", "Timestamp": ts(60)}
    assert found(first) == {"a": (1, "new", 1)}
    assert found(first, later) == {"a": (1, "quiet", 1), "b": (1, "new", 1)}
    assert found(first, later, late) == {"a": (2, "ongoing", 2), "b": (1, "quiet", 1)}
    assert found(first, later, late) == {"a": (2, "quiet", 2), "b": (1, "quiet", 1)}


def test_a_new_issue_store_tells_what_the_newest_day_brought(spark, data_root):
    days = [{"ServiceName": s, "Timestamp": ts(t), **THROWN} for s, t in (("old", 0), ("both", 5), ("both", 90_000), ("fresh", 90_001))]
    got = error_ticks.error_issue_tick(spark, tables_of(spark, data_root, spans=days)).select(F.col("Services")[0], "Status").collect()
    assert {tuple(r) for r in got} == {("old", "quiet"), ("both", "ongoing"), ("fresh", "new")}
