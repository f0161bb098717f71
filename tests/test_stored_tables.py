"""Hourly tables, range reports and loads that can be stopped and repeated."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spanforge.functions import columns as C
from spanforge.functions import sketch as S
from spanforge.operators import edge, rollups, servicemap
from spanforge.plans import hourly, rollup_tables
from spanforge.sources.tables import Tables

from .compare import assert_same
from .rows import BASE, tables_of, ts


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="stored-test-")


def test_ranges_cover_every_moment_once():
    hour = hourly.HOUR
    for start, end in ((hour // 2, 5 * hour + 7), (2 * hour, 4 * hour), (hour + 1, hour + 9), (hour - 1, 2 * hour + 1)):
        whole, rest = hourly.split_range(start, end, {0, 1, 2, 4})
        pieces = sorted([(h * hour, (h + 1) * hour) for h in whole] + rest)
        assert pieces[0][0] == start and pieces[-1][1] == end
        assert all(a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and set(whole) <= {0, 1, 2, 4}


def raw_report(spans, start, end):
    p = spans[(spans.Timestamp >= start) & (spans.Timestamp <= end)]
    rows = []
    for (org, service, env), g in p.groupby(["OrgId", "ServiceName", "DeploymentEnv"]):
        rows.append((org, service, env, len(g), g.w.sum(), int(g.err.sum()), g.w[g.err].sum() / g.w.sum(), g.Duration.mean() / 1e6))
    return pd.DataFrame(rows, columns=["OrgId", "ServiceName", "DeploymentEnv", "SpanCount", "EstimatedSpanCount", "ErrorCount", "ErrorRate", "AvgMs"])


def entry_rows(spark, source):
    spans = spark.read.parquet(os.path.join(source, "spans.parquet")).where(C.is_entry_span())
    return spans.select("OrgId", "ServiceName", C.deployment_env().alias("DeploymentEnv"), "Timestamp", "Duration", C.sample_rate().alias("w"), C.is_error().alias("err")).toPandas()


def test_range_report_equals_raw_spans(spark, data_root, folder):
    source = os.path.join(data_root, "sf0.01")
    rows = entry_rows(spark, source)
    keys = ["OrgId", "ServiceName", "DeploymentEnv"]
    day = dt.datetime(2026, 3, 5)
    for start, end in ((rollup_tables.REPORT_START, rollup_tables.REPORT_END), (day, day + dt.timedelta(minutes=50)), (day, day + dt.timedelta(hours=30))):
        got = rollup_tables.service_range_report(spark, source, start, end, store=folder).toPandas()
        assert_same(got, raw_report(rows, start, end), keys)
        inside = rows[(rows.Timestamp >= start) & (rows.Timestamp <= end)].groupby(keys).Duration
        for r in got.itertuples():
            values = inside.get_group((r.OrgId, r.ServiceName, r.DeploymentEnv)) / 1e6
            n = len(values)
            assert (values < r.P95Ms - 1e-6).sum() - 0.01 * n <= 0.95 * n <= (values <= r.P95Ms + 1e-6).sum() + 0.01 * n


def test_hours_are_built_once_and_again_when_they_grow(spark, data_root, folder):
    def source(*seconds):
        return tables_of(spark, data_root, spans=[{"Timestamp": ts(s), "SpanId": f"s{s}"} for s in seconds])

    def counts(data):
        return {r["Hour"]: r["SpanCount"] for r in rollup_tables.service_overview_hourly(spark, data, store=folder).collect()}

    first = source(10, 20, 3700, 10_900)
    assert sorted(counts(first).values()) == [1, 1, 2]
    table = rollup_tables._rollup_table(spark, folder, "", rollups.SERVICE_OVERVIEW_HOURLY)
    assert table.fill(first.spans) == []
    # A load that stopped before its commit leaves rows that nobody reads.
    table.tables.write(table.tables.new_batch(), "rows", rollups.SERVICE_OVERVIEW_HOURLY.partial_rows(first.spans), "Hour", by_tenant=False)
    late = source(10, 20, 30, 3700, 10_900)
    assert len(table.fill(late.spans)) == 1
    assert sorted(counts(late).values()) == [1, 1, 3]


def test_call_edges_are_repaired_by_late_spans(spark, data_root, folder):
    caller = {"SpanId": "p", "SpanKind": "Client", "ServiceName": "web", "Timestamp": ts(3590), "SpanAttributes": {"server.address": "api.local"}}
    answer = {"SpanId": "c", "ParentSpanId": "p", "SpanKind": "Server", "ServiceName": "api", "Timestamp": ts(3610)}
    other = {"SpanId": "x", "TraceId": "t2", "Timestamp": ts(3700)}
    for spans, edges in (([answer, other], 0), ([caller, answer, answer, other], 1)):
        data = tables_of(spark, data_root, spans=spans)
        found = rollup_tables.service_address_resolutions_hourly(spark, data, store=folder).collect()
        assert [(r["Hour"], r["CallCount"]) for r in found] == [(ts(3600), 1)] * edges
        assert servicemap.edges_hourly_from_pairs(servicemap.call_pairs(data.spans)).count() == edges


def test_quantiles_of_nearly_equal_values(spark):
    values = [5_000_000 + i for i in range(3000)]
    rows = spark.createDataFrame([(v, i % 7, float(1 + i % 3)) for i, v in enumerate(values)], "v long, m int, w double")
    for weight in (None, F.col("w")):
        parts = S.histogram_agg(rows, ["m"], F.col("v"), weight)
        whole = S.merge_histograms(parts.withColumn("g", F.lit(1)), ["g"]).select(*[S.hist_quantile(q).alias(str(q)) for q in (0.05, 0.5, 0.95)]).first()
        assert all(abs(whole[str(q)] - 5_000_000 - q * 3000) <= 30 for q in (0.05, 0.5, 0.95))


def group(i, dataset, dimensions, **measures):
    base = dict(group_id=i, polled_at=BASE, OrgId="org", dataset=dataset, resource="zone", bucket=BASE, dimensions=dimensions)
    return {**base, **dict.fromkeys(["events", "sample_interval", "bytes", "visits", "errors", "depth", "p50", "p95", "p99"]), **measures}


def edge_tables(spark, data_root, *groups):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "edge_groups.parquet")).schema
    return Tables(spark, None, {"edge_groups": spark.createDataFrame([tuple(g[f.name] for f in schema.fields) for g in groups], schema)})


def test_edge_breakdown_adds_up(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = edge.edge_traffic_breakdown(spark, source).toPandas()
    http = rows[rows.Dimension.isin(["status_class", "cache_status", "host"])].groupby(["OrgId", "Zone", "Dimension"]).Requests.sum().unstack()
    assert (http.nunique(axis=1) == 1).all() and len(http) > 0
    zones = edge.edge_zone_traffic(spark, source).toPandas().groupby(["OrgId", "Zone"]).Requests.sum()
    assert (http.host == zones).all() and (rows[rows.Dimension == "host"].Coverage.dropna() == 1).all()
