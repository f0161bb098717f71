"""What surrounds errors, log search, and thinned series, on built rows."""

import datetime as dt
import os
import random

import pandas as pd

from spanforge.functions.grouped import sorted_group_batches
from spanforge.operators import incidents

from .rows import BASE, tables_of, ts

THROWN = {"StatusCode": "Error", "EventsName": ["exception"], "EventsTimestamp": [BASE], "EventsAttributes": [{"exception.type": "Boom", "exception.message": "went wrong"}]}


def test_traces_with_errors_bring_their_logs(spark, data_root):
    spans = [{"SpanId": "r", "SpanName": "root"}, {"SpanId": "e", "ParentSpanId": "r", "Timestamp": ts(5), **THROWN}, {"TraceId": "t2", "StatusCode": "Error", "StatusMessage": "quiet"}]
    spans += [{"TraceId": "t3"}, {"TraceId": "", **THROWN}]
    logs = [{"TraceId": "t1", "Timestamp": ts(s), "Body": f"b{s}"} for s in (-3600, -3601, 0, 3600, 3601, 3600)] + [{"TraceId": "t3", "Body": "fine"}]
    logs.append({"TraceId": "t1", "Timestamp": dt.datetime(1970, 1, 1), "ObservedTimestamp": ts(9), "Body": "observed"})
    got = incidents.error_trace_context(spark, tables_of(spark, data_root, spans=spans, logs=logs)).collect()
    assert sorted((r["TraceId"], r["ErrorMessage"], r["SpanCount"], r["RootSpanName"], r["Body"] or "") for r in got) == [
        *(("t1", "went wrong", 2, "root", b) for b in ("b-3600", "b0", "b3600", "observed")), ("t2", "quiet", 1, "op", ""),
    ]


def test_errors_surface_where_no_parent_failed(spark, data_root):
    def span(span, parent, service, status="Error", **more):
        return {"SpanId": span, "ParentSpanId": parent, "ServiceName": service, "SpanName": service, "StatusCode": status, **more}

    spans = [span("a", "", "web", "Ok"), span("b", "a", "api"), span("c", "b", "db"), span("d", "b", "cache"), span("c", "b", "db", Timestamp=ts(1))]
    spans += [span("x", "x", "self", TraceId="t2"), span("p", "q", "loop", TraceId="t3"), span("q", "p", "loop", TraceId="t3"), span("o", "p", "origin", TraceId="t3")]
    got = incidents.error_origins(spark, tables_of(spark, data_root, spans=spans)).collect()
    assert sorted((r["OriginService"], r["SurfaceService"], r["Errors"], r["MaxSteps"]) for r in got) == [
        ("cache", "api", 1, 1), ("db", "api", 1, 1), ("origin", "loop", 1, 2), ("self", "self", 1, 0),
    ]


def test_errors_of_odd_spans_keep_their_origins(spark, data_root):
    def span(trace, span, parent, name, **more):
        return {"TraceId": trace, "SpanId": span, "ParentSpanId": parent, "ServiceName": name, "SpanName": name, "StatusCode": "Error", **more}

    spans = [span("t1", None, "b", "no id"), span("t1", "b", None, "below it"), span("t2", "a", None, None), span("t2", "b", "a", "child"), span("t2", "b", "a", "child")]
    spans += [span("t3", "p", "q", "ring"), span("t3", "q", "p", "ring"), span(None, "x", "", "stray"), span("", "x", "", "stray"), span("t2", "a", "", "other", OrgId=None)]
    found = incidents.error_origins(spark, tables_of(spark, data_root, spans=spans)).drop("FirstSeen", "LastSeen")
    assert {tuple(r) for r in found.collect()} == {("org_a", "child", "child", None, 1, 1, 1), (None, "other", "other", "other", 1, 1, 0)}


def test_plain_functions_get_whole_groups_as_arrays():
    batches = [pd.DataFrame({"k": list(k), "v": range(len(k))}) for k in ("aab", "", "bb", "bcd")]
    got = [tuple(r) for out in sorted_group_batches(iter(batches), ["k"], lambda g: [(g["k"][0], g["v"].tolist())] * (g["k"][0] != "c"), ["k", "v"]) for r in out.to_numpy()]
    assert got == [("a", [0, 1]), ("b", [2, 0, 1, 0]), ("d", [2])]


def test_critical_path_adds_up_to_the_root(spark, data_root):
    us = lambda start, length: {"Timestamp": BASE + dt.timedelta(microseconds=start), "Duration": length * 1000}
    spans = [
        {"SpanId": "r", "SpanName": "root", **us(0, 100)},
        {"SpanId": "a", "ParentSpanId": "r", "SpanName": "late", **us(60, 60)},  # ends after the root
        {"SpanId": "b", "ParentSpanId": "r", "SpanName": "hidden", **us(30, 40)},
        {"SpanId": "c", "ParentSpanId": "r", "SpanName": "first", **us(10, 45)},
        {"SpanId": "d", "ParentSpanId": "c", "SpanName": "inner", **us(20, 10)},
        {"SpanId": "e", "ParentSpanId": "nobody", "SpanName": "lost", **us(0, 10)},
    ]
    got = {r["SpanName"]: r["PathUs"] for r in incidents.critical_path_operations(spark, tables_of(spark, data_root, spans=spans)).collect()}
    assert got == {"root": 15, "late": 40, "first": 35, "inner": 10}


def test_critical_path_counts_a_repeated_span_once(spark, data_root):
    spans = [{"SpanId": "r", "SpanName": "root", "Duration": 9000}, {"SpanId": "a", "ParentSpanId": "r", "SpanName": "call", "Duration": 4000}]
    spans += [*spans, {"SpanId": "a", "ParentSpanId": "r", "SpanName": "again", "Duration": 3000}, {"SpanId": "r", "SpanName": "late", "Timestamp": ts(1)}]
    spans += [{"OrgId": "org_b", "SpanId": "r", "SpanName": "root", "Duration": 2000}, {"TraceId": "", "SpanName": "stray"}, {"TraceId": "t2", "SpanId": "r", "SpanName": "root", "Duration": 1000}]
    found = incidents.critical_path_operations(spark, tables_of(spark, data_root, spans=spans))
    assert sorted(tuple(r) for r in found.select("OrgId", "SpanName", "PathUs", "Traces").collect()) == [("org_a", "call", 4, 1), ("org_a", "root", 6, 2), ("org_b", "root", 2, 1)]


def test_critical_path_of_odd_spans(spark, data_root):
    def span(trace, span, parent, name, length=1000, **more):
        return {"TraceId": trace, "SpanId": span, "ParentSpanId": parent, "ServiceName": name, "SpanName": name, "Duration": length, **more}

    spans = [span("t1", "a", "gone", "lost"), span("t2", None, "", "no id", 5000), span("t2", "b", None, "below it", 2000), span("t3", "r", "", None, 7000), span("t3", "s", "r", None, 3000)]
    spans += [span("t4", "r", "", "root", 4000), span("t4", "u", "r", "unknown", None), span("t5", "r", "r", "root", 1000, OrgId=None), span(None, "r", "", "stray")]
    found = incidents.critical_path_operations(spark, tables_of(spark, data_root, spans=spans)).drop("SpanName")
    assert {tuple(r) for r in found.collect()} == {("org_a", "no id", 3, 1), ("org_a", "below it", 2, 1), ("org_a", None, 7, 1), ("org_a", "root", 4, 1), (None, "root", 1, 1)}


def test_critical_path_moves_spans_once_and_then_sums(spark, sf001):
    plan = incidents.critical_path_operations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    after, _, before = plan.partition("MapInPandas")
    assert (after.count("Exchange hashpartitioning"), before.count("Exchange hashpartitioning")) == (1, 1)


def test_user_impact_is_unknown_without_sessions(spark, data_root):
    spans = [{"SpanId": s, "TraceId": t, "ServiceName": "api", **THROWN} for s, t in (("1", "t1"), ("2", "t1"), ("3", "t2"))] + [{"TraceId": "t9", "StatusCode": "Error"}]
    like = spark.read.parquet(os.path.join(data_root, "sf0.001", "session_rows.parquet"))
    base = like.first().asDict() | {"OrgId": "org_a", "Version": 1, "UserId": "", "VisitorId": "v"}
    rows = [base | {"SessionId": s, "TraceIds": t} for s, t in (("s1", ["t1", "t1"]), ("s2", ["t2"]), ("s3", []))]
    data = tables_of(spark, data_root, spans=spans, session_rows=spark.createDataFrame([tuple(r[c] for c in like.columns) for r in rows], like.schema))
    got = {r["ErrorType"]: tuple(r)[3:] for r in incidents.error_user_impact(spark, data).collect()}
    assert got == {"Boom": (3, 2, 2, 2, 1, 0, 2 / 3), "": (1, 1, 0, None, None, None, None)}
