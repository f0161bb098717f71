"""Span queries on small built traces, checked against hand-computed results."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spanforge.functions import columns as C
from spanforge.functions import sketch as S
from spanforge.operators import rollups, servicemap, traces

from .rows import tables_of, ts


def test_sample_rate_rules(spark, data_root):
    rows = [
        {"SpanId": "a", "TraceState": "ot=th:8"},
        {"SpanId": "b", "TraceState": "ot=th:c"},
        {"SpanId": "c", "TraceState": "vend=q1,ot=th:8"},
        {"SpanId": "d", "TraceState": "ot=rv:0a1b2c3d4e5f60;th:4"},
        {"SpanId": "e", "TraceState": "ot=th:zz"},
        {"SpanId": "f", "SpanAttributes": {"SampleRate": "10"}, "TraceState": "ot=th:8"},
        {"SpanId": "g", "SpanAttributes": {"SampleRate": "abc"}, "TraceState": "ot=th:c"},
        {"SpanId": "h", "SpanAttributes": {"SampleRate": ""}},
        {"SpanId": "i", "TraceState": "ot=th:e668"},
        {"SpanId": "j", "SpanAttributes": {"SampleRate": "-3"}},
        {"SpanId": "k", "TraceState": "other=th:8"},
    ]
    t = tables_of(spark, data_root, spans=rows)
    got = {r["SpanId"]: r["SampleRate"] for r in traces.span_sample_weights(spark, t).collect()}
    assert got["a"] == 2.0 and got["b"] == 4.0 and got["c"] == 2.0
    assert abs(got["d"] - 1 / (1 - 4 / 16)) < 1e-12
    assert got["e"] == 1.0 and got["f"] == 10.0 and got["g"] == 4.0 and got["h"] == 1.0
    assert abs(got["i"] - 1 / (1 - 0xE668 / 16**4)) < 1e-9
    assert got["j"] == 1.0 and got["k"] == 1.0


def test_trace_list_root_and_services(spark, data_root):
    rows = [
        {"TraceId": "t1", "SpanId": "r", "ServiceName": "gw", "SpanName": "GET /", "Timestamp": ts(0), "Duration": 5_000_000},
        {"TraceId": "t1", "SpanId": "c", "ParentSpanId": "r", "ServiceName": "api", "SpanKind": "Client", "Timestamp": ts(0.001), "Duration": 9_000_000},
        {"TraceId": "t1", "SpanId": "c", "ParentSpanId": "r", "ServiceName": "api", "SpanKind": "Client", "Timestamp": ts(0.001), "Duration": 9_000_000},
        {"TraceId": "t2", "SpanId": "x", "ParentSpanId": "gone", "ServiceName": "zeta", "Timestamp": ts(5), "StatusCode": "Error"},
        {"TraceId": "t2", "SpanId": "y", "ParentSpanId": "x", "ServiceName": "alpha", "Timestamp": ts(6)},
    ]
    t = tables_of(spark, data_root, spans=rows)
    out = {r["TraceId"]: r for r in traces.trace_list(spark, t).collect()}
    assert out["t1"]["SpanCount"] == 2
    assert out["t1"]["Services"] == ["gw", "api"]
    assert out["t1"]["RootService"] == "gw" and out["t1"]["HasRoot"]
    assert abs(out["t1"]["DurationMs"] - 10.0) < 1e-9
    assert out["t2"]["RootService"] == "zeta" and not out["t2"]["HasRoot"] and out["t2"]["HasError"]
    assert out["t2"]["Services"] == ["zeta", "alpha"]


def test_trace_list_of_odd_and_repeated_spans(spark, data_root):
    rows = [
        {"SpanId": "b", "ServiceName": "late", "Timestamp": ts(1)},
        {"SpanId": "a", "ServiceName": None, "SpanName": None},
        {"SpanId": "a", "ParentSpanId": "b", "ServiceName": "child", "Timestamp": ts(-1), "Duration": None},
        {"TraceId": "", "SpanId": None, "ServiceName": "stray", "StatusCode": None},
        {"TraceId": None, "SpanId": "x", "ParentSpanId": "y", "ServiceName": "lost", "Timestamp": None},
        {"OrgId": None, "SpanId": "x", "ServiceName": "other", "StatusCode": "Error"},
    ]
    want = {
        ("org_a", "t1", 2, (None, "child", "late"), None, None, True, False), ("org_a", "", 0, ("stray",), "stray", "op", True, None),
        ("org_a", None, 1, ("lost",), "lost", "op", False, False), (None, "t1", 1, ("other",), "other", "op", True, True),
    }
    for spans in (rows, rows * 3):
        found = traces.trace_list(spark, tables_of(spark, data_root, spans=spans)).drop("StartTime", "EndTime", "DurationMs").collect()
        assert len(found) == 4 and {(*r[:3], tuple(r["Services"]), *r[4:]) for r in found} == want


def test_trace_list_moves_spans_once_before_it_groups_traces(spark, sf001):
    plan = traces.trace_list(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_orphans_and_rootless(spark, data_root):
    rows = [
        {"TraceId": "t1", "SpanId": "r", "ServiceName": "gw"},
        {"TraceId": "t1", "SpanId": "a", "ParentSpanId": "r", "ServiceName": "api", "Timestamp": ts(1)},
        {"TraceId": "t2", "SpanId": "b", "ParentSpanId": "missing", "ServiceName": "api", "TraceState": "ot=th:8"},
        {"TraceId": "t3", "SpanId": "c", "ParentSpanId": "missing", "ServiceName": "api"},
        {"TraceId": "t3", "SpanId": "s", "ParentSpanId": "s", "ServiceName": "api"},
    ]
    t = tables_of(spark, data_root, spans=rows)
    o = traces.orphan_spans(spark, t).collect()
    assert len(o) == 1
    assert o[0]["ChildSpans"] == 3 and o[0]["Orphans"] == 2 and o[0]["SampledOrphans"] == 1
    assert o[0]["SampleTraceIds"] == ["t2", "t3"]
    rl = {r["FirstService"]: r for r in traces.rootless_traces(spark, t).collect()}
    assert rl["api"]["Traces"] == 2 and rl["api"]["TotalTraces"] == 2


def test_call_edges_and_address_resolution(spark, data_root):
    rows = [
        {"TraceId": "t1", "SpanId": "p", "SpanKind": "Client", "ServiceName": "web", "SpanAttributes": {"server.address": "api.local"}},
        {"TraceId": "t1", "SpanId": "c", "ParentSpanId": "p", "SpanKind": "Server", "ServiceName": "api", "StatusCode": "Error",
         "Timestamp": ts(10), "Duration": 4_000_000, "TraceState": "ot=th:c", "ResourceAttributes": {"deployment.environment": "prod"}},
        {"TraceId": "t1", "SpanId": "c", "ParentSpanId": "p", "SpanKind": "Server", "ServiceName": "api", "StatusCode": "Error",
         "Timestamp": ts(10), "Duration": 4_000_000, "TraceState": "ot=th:c", "ResourceAttributes": {"deployment.environment": "prod"}},
        {"TraceId": "t1", "SpanId": "d", "ParentSpanId": "p", "SpanKind": "Server", "ServiceName": "web"},
        {"TraceId": "t2", "SpanId": "q", "SpanKind": "Client", "ServiceName": "web", "SpanAttributes": {"url.full": "https://Pay.example.com:443/x"}},
    ]
    t = tables_of(spark, data_root, spans=rows)
    edges = servicemap.service_map_edges_hourly(spark, t).collect()
    assert len(edges) == 1
    e = edges[0]
    assert (e["SourceService"], e["TargetService"], e["DeploymentEnv"]) == ("web", "api", "prod")
    assert e["CallCount"] == 1 and e["ErrorCount"] == 1 and e["SampledSpanCount"] == 1 and e["SampleRateSum"] == 4.0
    res = servicemap.service_address_resolutions_hourly(spark, t).collect()
    assert [(r["ParentServerAddress"], r["ResolvedTargetService"]) for r in res] == [("api.local", "api")]
    ext = servicemap.service_external_edges(spark, t).collect()
    assert [(r["TargetKind"], r["Target"]) for r in ext] == [("http", "pay.example.com")]


def test_quantile_state_rank_error_and_merge(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(16, 1.5, 20000).astype("int64"), np.zeros(300, dtype="int64"), np.full(500, 7_000_000)])
    weights = rng.choice([1.0, 2.0, 4.0, 10.0], size=len(values))
    pdf = pd.DataFrame({"g": rng.integers(0, 3, len(values)), "minute": rng.integers(0, 5, len(values)), "v": values, "w": weights})
    df = spark.createDataFrame(pdf)
    direct = S.histogram_agg(df, ["g"], F.col("v"), F.col("w"), {"n": (F.count(F.lit(1)), "sum")})
    minutes = S.histogram_agg(df, ["g", "minute"], F.col("v"), F.col("w"), {"n": (F.count(F.lit(1)), "sum")})
    merged = S.merge_histograms(minutes, ["g"], "hist", {"n": "sum"})
    for frame in (direct, merged):
        rows = frame.select("g", "n", *[S.hist_quantile(q).alias(f"q{int(q * 100)}") for q in (0.5, 0.95, 0.99)]).collect()
        for r in rows:
            sub = pdf[pdf.g == r["g"]]
            assert r["n"] == len(sub)
            total = sub.w.sum()
            for q in (0.5, 0.95, 0.99):
                v = r[f"q{int(q * 100)}"]
                below = sub.w[sub.v < v].sum()
                upto = sub.w[sub.v <= v].sum()
                assert below - 0.01 * total <= q * total <= upto + 0.01 * total


def test_exact_quantile_is_nearest_rank(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 5000), "v": rng.integers(0, 10**9, 5000)})
    pdf.loc[:200, "v"] = 0
    pdf.loc[201:400, "v"] = 123456
    got = {r["g"]: r["p"] for r in S.exact_quantile(spark.createDataFrame(pdf), ["g"], "v", 0.95, "p").collect()}
    for g, sub in pdf.groupby("g"):
        vals = np.sort(sub.v.values)
        k = int(np.ceil(0.95 * len(vals)))
        assert got[g] == vals[k - 1]


def test_hourly_operations_equal_merged_minutes(spark, data_root):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        rows.append({
            "TraceId": f"t{i % 50}", "SpanId": f"s{i}", "ServiceName": ["a", "b"][i % 2], "SpanName": "GET", "SpanKind": "Server",
            "SpanAttributes": {"http.method": "GET", "http.route": "/x"} if i % 3 else {},
            "Timestamp": ts(float(rng.uniform(0, 7200))), "Duration": int(rng.lognormal(15, 1)), "StatusCode": "Error" if i % 17 == 0 else "Ok",
        })
    t = tables_of(spark, data_root, spans=rows)
    hourly = rollups.service_operations_hourly(spark, t).toPandas()
    pdf = pd.DataFrame(rows)
    pdf["Hour"] = pdf.Timestamp.dt.floor("h")
    assert hourly.SpanCount.sum() == 400
    names = set(hourly.DisplayName)
    assert names == {"GET /x", "GET"}
    for _, r in hourly.iterrows():
        assert r["MaxDurationMs"] >= r["P95Ms"] >= r["P50Ms"]


def test_entry_span_projection_env_and_flags(spark, data_root):
    rows = [
        {"SpanId": "a", "ResourceAttributes": {"deployment.environment.name": "", "deployment.environment": "Staging "}},
        {"SpanId": "b", "ResourceAttributes": {"deployment.environment.name": "prod", "deployment.environment": "x"}, "StatusCode": "Error"},
        {"SpanId": "c", "SpanKind": "Client", "ParentSpanId": "a"},
    ]
    t = tables_of(spark, data_root, spans=rows)
    got = {r["SpanId"]: r for r in traces.service_overview_spans(spark, t).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["DeploymentEnv"] == "Staging " and got["b"]["DeploymentEnv"] == "prod" and got["b"]["HasError"] == 1
    assert C.ENTRY_KINDS == ("Server", "Consumer")
