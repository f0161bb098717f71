"""Search, waterfall, error charts, facets and inventories on small built rows."""

from datetime import timedelta

from spanforge.operators import metrics, services, sessions

from .rows import BASE, tables_of, ts

THROWN = {"StatusCode": "Error", "EventsName": ["log", "exception"], "EventsTimestamp": [BASE, BASE], "EventsAttributes": [{}, {"exception.type": "Boom"}]}


def ids(df):
    return [r["SpanId"] for r in df.collect()]


def test_service_facets_count_entry_spans(spark, data_root):
    release = {"deployment.commit_sha": "abc", "deployment.environment": "prod"}
    rows = [{"ResourceAttributes": release}, {"ResourceAttributes": release}, {"SpanKind": "Internal", "ParentSpanId": "p"}, {"ServiceName": ""}]
    out = services.services_facets(spark, tables_of(spark, data_root, spans=rows)).collect()
    assert {(r["FacetType"], r["Value"]): r["Count"] for r in out} == {("service", "svc"): 2, ("commit_sha", "abc"): 2, ("environment", "prod"): 2}


def test_metric_summary_counts_series(spark, data_root):
    points = [
        {"Attributes": {"a": "1", "b": "2"}, "Value": float("nan")},
        {"Attributes": {"b": "2", "a": "1"}, "TimeUnix": ts(9)},
        {"Attributes": {"a": "1"}, "ServiceName": ""},
        {"TimeUnix": ts(100)},
    ]
    t = tables_of(spark, data_root, points=points)
    t = t.with_table("histogram_points", spark.read.parquet(f"{data_root}/sf0.001/histogram_points.parquet").limit(0))
    row, = metrics.metrics_summary(spark, t, start=ts(0), end=ts(9)).collect()
    assert (row["Points"], row["Series"], row["Services"], row["FirstSeen"], row["LastSeen"]) == (3, 2, 1, ts(0), ts(9))


def test_host_inventory(spark, data_root):
    at = lambda host, seconds, value, **more: {"ResourceAttributes": {"host.name": host}, "TimeUnix": ts(seconds), "Value": value, **more}
    gauge = {"MetricName": "system.cpu.utilization", "MetricType": "gauge", "IsMonotonic": False}
    network = {"MetricName": "system.network.io", "Attributes": {"direction": "receive"}}
    points = [
        at("a", 0, 0.2, **gauge), at("a", 0, 0.2, **gauge), at("a", 60, 0.8, **gauge), at("a", 90, float("nan"), **gauge),
        at("a", 0, 100.0, **network), at("a", 60, 150.0, **network), at("a", 70, 5.0, **network, StartTimeUnix=ts(65)), at("a", 80, 15.0, **network, StartTimeUnix=ts(65)),
        at("b", 500, 0.5, **gauge), at("", 900, 0.5, **gauge),
    ]
    out = {r["Host"]: r for r in metrics.host_inventory(spark, tables_of(spark, data_root, points=points)).collect()}
    assert set(out) == {"a", "b"}
    a = out["a"]
    assert (a["AvgCpu"], a["MaxCpu"], a["AvgMemory"], a["BytesReceived"], a["BytesSent"], a["LastSeen"], a["Stale"]) == (0.5, 0.8, None, 60.0, 0.0, ts(80), True)


def test_session_facets(spark, data_root):
    lengths = [999, 1414, 1415, 2000, 8000, None, 0]
    rows = spark.createDataFrame(
        [("o", f"s{i}", 2, ms, "web", "", "DE", "phone", 1 if i == 0 else 0) for i, ms in enumerate(lengths)] + [("o", "s0", 1, None, "old", "", "", "", 0)],
        "OrgId string, SessionId string, Version long, DurationMs long, ServiceName string, BrowserName string, Country string, DeviceType string, ErrorCount long",
    )
    out = {(r["FacetType"], r["Value"]): r["Count"] for r in sessions.session_facets(spark, tables_of(spark, data_root, session_rows=rows)).collect()}
    assert out == {
        ("service", "web"): 7, ("country", "DE"): 7, ("device", "phone"): 7, ("errors", "true"): 1,
        ("duration_bucket", "1000"): 2, ("duration_bucket", "1414"): 1, ("duration_bucket", "2000"): 1, ("duration_bucket", "8000"): 1,
        ("duration_stat", "p50"): 1415, ("duration_stat", "p95"): 6800,
    }


def test_session_transcript(spark, data_root):
    events = [
        {"Seq": 2, "Timestamp": ts(2), "Type": "network", "NetStatus": 500}, {"Seq": 1, "Timestamp": ts(0.5)}, {"Seq": 1, "Timestamp": ts(0.5)},
        {"Seq": 1, "Timestamp": ts(0.5), "Attributes": {"k": "v"}}, {"Seq": 3, "Timestamp": ts(3), "Type": "ERROR"},
    ]
    t = tables_of(spark, data_root, events=events)
    out = sorted(sessions.session_transcript(spark, t).collect(), key=lambda r: r["Position"])
    assert [(r["Position"], r["OffsetMs"], r["WentWrong"]) for r in out] == [(1, 0.0, False), (2, 0.0, False), (3, 1500.0, True), (4, 2500.0, False)]
    assert [r["Position"] for r in sessions.session_transcript(spark, t, session="sess", problems_only=True).collect()] == [3]
