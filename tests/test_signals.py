"""Logs, metrics, sessions, ingest and streaming on small built inputs."""

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spanforge.functions import drain as D
from spanforge.functions.ranking import global_rank
from spanforge.operators import anomaly, metrics, rollups, sessions
from spanforge.sources import  prometheus
from spanforge.sources.tables import Tables

from .rows import BASE, tables_of, ts


def _exports(spark, data_root, rows):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "otlp_exports.parquet")).schema
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_prometheus_histogram_buckets_and_bad_lines(spark, data_root):
    # Made-up exposition body for the test.
    body = "\n".join([
        "# TYPE req histogram",
        'req_bucket{le="0.1",path="/a"} 3',
        'req_bucket{le="1",path="/a"} 5',
        'req_bucket{le="+Inf",path="/a"} 9',
        'req_sum{path="/a"} 4.5',
        'req_count{path="/a"} 9',
        "# TYPE hits counter",
        'hits_total{code="200"} 10 1772409600000',
        "temp 21.5",
        "broken line here",
        "# TYPE lat summary",
        'lat{quantile="0.5"} 0.2',
        "lat_sum 3",
        "lat_count 4",
    ])
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "scrape_bodies.parquet")).schema
    row = {"scrape_id": 5, "scraped_at": BASE, "OrgId": "org_a", "target_url": "http://10.0.0.1:9100/metrics", "job": "node", "status_code": 200, "body": body}
    failed = dict(row, scrape_id=6, status_code=503)
    frame = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in (row, failed)], schema)
    samples, bad = prometheus.parse_samples(frame)
    points = {(r["MetricType"], r["MetricName"]): r for r in prometheus.points_from_samples(samples).collect()}
    h = points[("histogram", "req")]
    assert h["BucketCounts"] == [3, 2, 4] and h["ExplicitBounds"] == [0.1, 1.0] and h["Count"] == 9 and h["Sum"] == 4.5
    assert h["Attributes"] == {"path": "/a", "instance": "10.0.0.1:9100"}
    assert points[("sum", "hits_total")]["IsMonotonic"] and points[("gauge", "temp")]["Value"] == 21.5
    assert points[("gauge", "lat")]["Attributes"]["quantile"] == "0.5"
    assert points[("sum", "lat_sum")]["IsMonotonic"] and points[("sum", "lat_count")]["Value"] == 4.0
    assert [r["MalformedLines"] for r in bad.collect()] == [1]
    assert all(r["scrape_id"] == 5 for r in samples.collect())


def test_drain_clusters_variable_positions():
    msgs = ["user <*> logged in from <ip>", "user <*> logged in from <ip>", "cache miss for key alpha", "cache miss for key beta"]
    out = D.cluster_branch(msgs)
    assert out[0] == "user <*> logged in from <ip>"
    assert out[2] == out[3] == "cache miss for key <*>"


def test_query_key_normaliser(spark):
    df = spark.createDataFrame([("SELECT * FROM t WHERE id = 42 AND name = 'x'   AND k IN (1, 2,3)",)], "s string")
    assert df.select(rollups.query_key(F.col("s"))).first()[0] == "select * from t where id = ? and name = ? and k in (?)"


def test_counter_rate_drops_resets_and_repeats(spark, data_root):
    pts = []
    for i, v in enumerate([10, 20, 20, 5, 15]):
        pts.append({"TimeUnix": ts(60 * i), "Value": float(v), "StartTimeUnix": BASE if i < 3 else ts(170)})
    pts.append(dict(pts[1]))
    pts.append({"TimeUnix": ts(30), "Value": float("nan")})
    t = tables_of(spark, data_root, points=pts)
    r = metrics.metrics_rate(spark, t, bucket_seconds=3600).collect()
    assert len(r) == 1 and r[0]["Increase"] == 20.0


def test_web_funnel_ordered_steps(spark, data_root):
    ev = []
    for sess, paths in {"s1": ["/", "/products/9", "/cart", "/checkout"], "s2": ["/cart", "/", "/products/1"], "s3": ["/products/a/b", "/"]}.items():
        for i, p in enumerate(paths):
            ev.append({"SessionId": sess, "Seq": i, "Timestamp": ts(i), "Url": f"https://Shop.example{p}?q=1"})
    ev.append({"SessionId": "s4", "Type": "NAVIGATION", "Url": "https://shop.example/"})
    t = tables_of(spark, data_root, events=ev)
    got = {r["Step"]: r for r in sessions.web_funnel(spark, t).collect()}
    assert [got[i]["Sessions"] for i in (1, 2, 3, 4)] == [3, 2, 1, 1]
    assert abs(got[2]["ConversionFromFirst"] - 2 / 3) < 1e-12


def test_rolling_error_counts_brute_force(spark, data_root):
    rng = np.random.default_rng(2)
    secs = sorted(float(x) for x in rng.uniform(0, 7200, 60))
    t = tables_of(spark, data_root, spans=[{"SpanId": f"e{i}", "StatusCode": "Error", "Timestamp": ts(s)} for i, s in enumerate(secs)])
    got = {r["T"]: r["Count"] for r in anomaly.rolling_error_counts(spark, t).collect()}
    first = (int(secs[0]) // 300 + 1) * 300
    last = -(-int(np.ceil(secs[-1])) // 300) * 300
    expected_points = list(range(first, last + 1, 300))
    assert sorted(got) == [ts(p) for p in expected_points]
    for p in expected_points:
        assert got[ts(p)] == sum(1 for s in secs if p - 1800 <= s < p)


def test_global_rank_is_dense_order(spark):
    pdf = pd.DataFrame({"v": np.random.default_rng(1).permutation(997), "k": ["x"] * 997})
    ranked = global_rank(spark.createDataFrame(pdf), [F.col("v").desc()], "Rank").toPandas()
    assert sorted(ranked.Rank) == list(range(1, 998))
    assert (ranked.sort_values("Rank").v.values == np.arange(996, -1, -1)).all()


def test_session_meta_cleanup_caps_fields_and_traits(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(folder, "session_rows.parquet")).limit(1)
    traits = {f"k{i:02d}" + "é" * 40: "v" * 2000 for i in range(30)}
    rows = rows.withColumn("UtmCampaign", F.lit("c" * 127 + "€")).withColumn("UserTraits", F.create_map(*[F.lit(x) for kv in traits.items() for x in kv]))
    t = Tables(spark, None, {"session_rows": rows})
    out = sessions.session_meta_cleanup(spark, t).first()
    assert out["UtmCampaign"] == "c" * 127
    assert len(out["UserTraits"]) == 24
    for k, v in out["UserTraits"].items():
        assert len(k.encode("utf-8")) <= 64 and len(v) == 1024
    assert sorted(out["UserTraits"]) == sorted(k.encode("utf-8")[:64].decode("utf-8", "ignore") for k in list(traits)[:24])


def test_incident_fold_opens_resolves_and_counts_checks(spark):
    h = [BASE + pd.Timedelta(hours=i) for i in range(12)]
    statuses = ["breached", "breached", "breached", "healthy", "skipped", "healthy", "healthy",
                "breached", "healthy", "breached", "breached", "healthy"]
    values = [0.2, 0.3, 0.5, 0.0, 0.0, 0.0, 0.0, 0.4, 0.0, 0.6, 0.7, 0.0]
    severities = ["warning", "warning", "critical"] + ["warning"] * 9
    rows = [("org_a", "api", h[i], "error_rate", values[i], statuses[i], severities[i]) for i in range(12)]
    checks = spark.createDataFrame(rows, "OrgId string, ServiceName string, Hour timestamp, Signal string, Value double, Status string, Severity string")
    got = sorted(anomaly.incidents_from_checks(checks).collect(), key=lambda r: r["IncidentNo"])
    assert len(got) == 2
    first, second = got
    assert (first["OpenedAt"], first["ResolvedAt"], first["Checks"], first["PeakValue"], first["Severity"]) == (h[1], h[6], 6, 0.5, "critical")
    assert (second["OpenedAt"], second["ResolvedAt"], second["Checks"], second["PeakValue"]) == (h[10], None, 2, 0.7)


def test_incident_consolidation_attach_reopen_and_cap(spark):
    t0 = BASE
    half = pd.Timedelta(minutes=30)
    rows = [("org_a", "api", "prod", 1, t0, "warning"), ("org_a", "api", "prod", 2, t0 + half, "critical")]
    rows.append(("org_a", "api", "prod", 3, t0 + 4 * half, "warning"))
    rows.append(("org_a", "api", "prod", 3, t0 + 10 * half, "warning"))
    rows += [("org_a", "web", "prod", 100 + i, t0, "warning") for i in range(60)]
    breaches = spark.createDataFrame(rows, "OrgId string, ServiceName string, DeploymentEnv string, FingerprintHash long, WindowStart timestamp, Severity string")
    got = {(r["ServiceName"], r["IncidentNo"]): r for r in anomaly.incidents_from_breaches(breaches).collect()}
    assert set(got) == {("api", 1), ("api", 2), ("web", 1)}
    a1, a2, w1 = got[("api", 1)], got[("api", 2)], got[("web", 1)]
    assert (a1["Fingerprints"], a1["Breaches"], a1["Severity"], a1["Reopens"]) == (2, 2, "critical", 0)
    assert (a2["FirstTriggeredAt"], a2["Reopens"], a2["LastReopenedAt"], a2["Breaches"], a2["ResolvedAt"]) == (t0 + 4 * half, 1, t0 + 10 * half, 2, None)
    assert (w1["Fingerprints"], w1["Breaches"]) == (50, 60)


def test_error_rate_anomaly_flags_spike_over_robust_baseline(spark, data_root):
    rows = []
    n = 0
    for day in range(8):
        for hour in (11, 12, 13):
            if day == 7 and hour != 12:
                continue
            errors_in_hour = 50 if day == 7 else 1
            for i in range(100):
                n += 1
                rows.append({
                    "TraceId": f"t{n}", "SpanId": f"s{n}", "ServiceName": "api", "Timestamp": ts(day * 86400 + hour * 3600 + i),
                    "StatusCode": "Error" if i < errors_in_hour else "Ok",
                })
    t = tables_of(spark, data_root, spans=rows)
    got = [r.asDict() for r in anomaly.error_rate_anomaly(spark, t).collect()]
    assert len(got) == 1
    row = got[0]
    assert row["Hour"] == ts(7 * 86400 + 12 * 3600)
    assert abs(row["ErrorRate"] - 0.5) < 1e-12 and abs(row["Threshold"] - 0.03) < 1e-12
    assert row["Severity"] == "critical"


def test_throughput_outage_flags_collapse_and_empty_hour(spark, data_root):
    rows = []
    n = 0
    for hour in range(8 * 24):
        day, hod = divmod(hour, 24)
        per_hour = 40
        if day == 7 and hod == 5:
            per_hour = 1
        if day == 7 and hod == 6:
            per_hour = 0
        for i in range(per_hour):
            n += 1
            rows.append({"TraceId": f"t{n}", "SpanId": f"s{n}", "ServiceName": "api", "Timestamp": ts(hour * 3600 + i)})
    t = tables_of(spark, data_root, spans=rows)
    got = sorted((r["Hour"], r["Requests"], r["RequestsMedian"]) for r in anomaly.throughput_outage(spark, t).collect())
    assert got == [(ts(7 * 86400 + 5 * 3600), 1.0, 40.0), (ts(7 * 86400 + 6 * 3600), 0.0, 40.0)]
