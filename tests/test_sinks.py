"""Rollup backfill and history pruning."""

import datetime as dt
import os
import tempfile

import pandas as pd

from spanforge.operators import rollups
from spanforge.sources import sinks

from .compare import assert_same
from .rows import BASE

KEYS = ["OrgId", "Hour", "ServiceName", "DeploymentEnv", "ServiceNamespace", "CommitSha"]


def test_backfill_equals_one_pass_and_rerun_replaces(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    expected = rollups.service_overview_hourly(spark, folder).toPandas()
    target = os.path.join(tempfile.mkdtemp(prefix="backfill-test-"), "rollup")
    got = sinks.service_overview_backfill(spark, folder, target=target, days_per_chunk=3).toPandas()
    assert_same(got, expected, KEYS)
    spans = spark.read.parquet(os.path.join(folder, "spans.parquet"))
    first_day = min(r["d"] for r in spans.selectExpr("to_date(Timestamp) AS d").distinct().collect())
    sinks.backfill_rollup(spark, spans, rollups.SERVICE_OVERVIEW_HOURLY.run, "Timestamp", "Hour", target, days=[first_day])
    again = spark.read.parquet(target).drop("Day").toPandas()
    assert_same(again, expected, KEYS)


def test_prune_history_matches_brute_force(spark, data_root):
    rows = []
    for i in range(12):
        rows.append(("org_a", "http://a/metrics", BASE + dt.timedelta(hours=i)))
    rows.append(("org_a", "http://a/metrics", BASE + dt.timedelta(hours=9)))
    rows.append(("org_a", "http://b/metrics", BASE + dt.timedelta(hours=11)))
    rows.append(("org_b", "http://a/metrics", BASE - dt.timedelta(days=3)))
    rows.append(("org_b", "http://a/metrics", None))
    df = spark.createDataFrame(rows, "OrgId string, target_url string, scraped_at timestamp")
    now = BASE + dt.timedelta(hours=12)
    got = sinks.prune_history(df, ["OrgId", "target_url"], "scraped_at", now, dt.timedelta(hours=6), 3).toPandas()
    pdf = pd.DataFrame(rows, columns=["OrgId", "target_url", "scraped_at"])
    young = pdf[pdf["scraped_at"] >= now - dt.timedelta(hours=6)]
    kept = []
    for _, g in young.groupby(["OrgId", "target_url"]):
        newest = g.sort_values("scraped_at", ascending=False)
        boundary = newest["scraped_at"].iloc[min(3, len(newest)) - 1]
        kept.append(g[g["scraped_at"] >= boundary])
    expected = pd.concat(kept)
    assert len(got) == len(expected) == 5
    assert sorted(map(tuple, got.astype(str).values)) == sorted(map(tuple, expected.astype(str).values))


def test_scrape_history_prune_keeps_last_day(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    kept = sinks.scrape_history_prune(spark, folder)
    newest = kept.agg({"scraped_at": "max"}).first()[0]
    oldest = kept.agg({"scraped_at": "min"}).first()[0]
    assert newest - oldest <= dt.timedelta(hours=24)
    assert kept.count() > 0
