"""Anomaly detection on golden signals and error fingerprints.

Hourly golden signals per service are compared with a robust baseline (median
and scaled MAD) over the matching hours of the previous seven days, hour of
day +-1. Baselines are built by fanning each hourly row out to the 21 later
hours it is a sample for and grouping -- at most 21 values per group, no
window over unbounded partitions. Detector results are folded into incidents
per detector key by a small ordered state machine per key.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import columns as C
from ..functions.ranking import with_each_literal, with_scalars
from ..functions.sketch import exact_quantile
from ..session import ship_package
from ..sources.tables import tables
from .errors import error_events
from .traces import spans_of

MAD_TO_SIGMA = 1.4826
MIN_BASELINE_SAMPLES = 6
GOLDEN_MIN_VOLUME = 50
# Sensitivity presets: (k on the robust sigma, ratio guard on the median).
SENSITIVITY = {"low": (6.0, 3.0), "normal": (4.0, 2.0), "high": (3.0, 1.5)}
THROUGHPUT_MIN_BASELINE_SAMPLES = 14
THROUGHPUT_MIN_MEDIAN = 30
THROUGHPUT_OUTAGE_FRACTION = 0.05


def hourly_golden_signals(spans: DataFrame) -> DataFrame:
    """Weighted requests, weighted error rate and exact nearest-rank p95 per service hour."""
    rows = spans.filter(C.is_entry_span()).select(
        "OrgId", "ServiceName", C.hour_of("Timestamp").alias("Hour"), C.sample_rate().alias("w"), C.is_error().alias("err"), "Duration"
    )
    agg = rows.groupBy("OrgId", "ServiceName", "Hour").agg(
        F.sum("w").alias("Requests"),
        F.sum(F.when(F.col("err"), F.col("w")).otherwise(0.0)).alias("ErrW"),
    )
    p95 = exact_quantile(rows, ["OrgId", "ServiceName", "Hour"], "Duration", 0.95, "p95ns")
    agg = agg.join(p95, ["OrgId", "ServiceName", "Hour"])
    return agg.select(
        "OrgId", "ServiceName", "Hour", "Requests",
        C.safe_div(F.col("ErrW"), F.col("Requests"), F.lit(0.0)).alias("ErrorRate"),
        (F.col("p95ns") / 1e6).alias("P95Ms"),
    )


# Hour lags of the baseline samples: the same hour one to seven days back, and the hour either side.
BASELINE_LAGS = [(d * 24 - o,) for d in range(1, 8) for o in (-1, 0, 1)]


def baseline_samples(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target (OrgId, ServiceName, Hour), the hourly rows at
    Hour - d days + o hours (d = 1..7, o = -1, 0, +1) that exist."""
    fanned = with_each_literal(hourly, BASELINE_LAGS, ["lag_hours"]).select(
        "OrgId", "ServiceName", (F.col("Hour") + F.make_dt_interval(hours=F.col("lag_hours"))).alias("Hour"),
        F.col("Requests").alias("sr"), F.col("ErrorRate").alias("se"), F.col("P95Ms").alias("sp"),
    )
    joined = targets.select("OrgId", "ServiceName", "Hour").join(fanned, ["OrgId", "ServiceName", "Hour"], "left")
    return joined.groupBy("OrgId", "ServiceName", "Hour").agg(
        F.count("sr").alias("Samples"),
        F.collect_list("sr").alias("req"),
        F.collect_list("se").alias("err"),
        F.collect_list("sp").alias("p95"),
    )


def _sorted_median(s: Column) -> Column:
    """Median of an already sorted array column."""
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    even = (F.try_element_at(s, F.greatest(mid, F.lit(1))) + F.try_element_at(s, mid + 1)) / 2.0
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, F.try_element_at(s, mid + 1)).otherwise(even)


def baselines(hourly: DataFrame, targets: DataFrame) -> DataFrame:
    samples = baseline_samples(hourly, targets)
    out = samples
    for col, name in (("req", "Requests"), ("err", "ErrorRate"), ("p95", "P95")):
        med = f"{name}Median"
        out = out.withColumn(f"{col}_s", F.array_sort(col))
        out = out.withColumn(med, _sorted_median(F.col(f"{col}_s")))
        median_col = F.col(med)
        out = out.withColumn(f"{col}_d", F.array_sort(F.transform(col, lambda x: F.abs(x - median_col))))
        out = out.withColumn(f"{name}Sigma", _sorted_median(F.col(f"{col}_d")) * MAD_TO_SIGMA)
    return out.select(
        "OrgId", "ServiceName", "Hour", F.col("Samples").cast("int").alias("Samples"),
        "RequestsMedian", "RequestsSigma", "ErrorRateMedian", "ErrorRateSigma", "P95Median", "P95Sigma",
    )


def golden_signal_baseline(spark: SparkSession, source) -> DataFrame:
    """Robust hourly baselines per service over matching hours of the previous week."""
    hourly = hourly_golden_signals(spans_of(spark, source))
    return baselines(hourly, hourly)


def _evaluated(spark: SparkSession, source) -> DataFrame:
    hourly = hourly_golden_signals(spans_of(spark, source))
    return hourly.join(baselines(hourly, hourly), ["OrgId", "ServiceName", "Hour"])


def error_rate_checks(evaluated: DataFrame, sensitivity: str = "normal") -> DataFrame:
    k, ratio = SENSITIVITY[sensitivity]
    m = F.col("ErrorRateMedian")
    s = F.greatest(F.col("ErrorRateSigma"), F.lit(0.005), 0.25 * m)
    threshold = F.greatest(m + k * s, m * ratio, m + 0.02, F.lit(0.01))
    ok = (F.col("Samples") >= MIN_BASELINE_SAMPLES) & (F.col("Requests") >= GOLDEN_MIN_VOLUME)
    return evaluated.select(
        "OrgId", "ServiceName", "Hour", F.lit("error_rate").alias("Signal"), F.col("ErrorRate").alias("Value"), threshold.alias("Threshold"),
        F.when(~ok, "skipped").when(F.col("ErrorRate") > threshold, "breached").otherwise("healthy").alias("Status"),
        F.when(F.col("ErrorRate") >= F.greatest(3 * m, m + 0.1), "critical").otherwise("warning").alias("Severity"),
    )


def latency_checks(evaluated: DataFrame, sensitivity: str = "normal") -> DataFrame:
    k, ratio = SENSITIVITY[sensitivity]
    m = F.col("P95Median")
    s = F.greatest(F.col("P95Sigma"), F.lit(5.0), 0.1 * m)
    threshold = F.greatest(m + k * s, m * (1 + (ratio - 1) / 2), m + 50)
    ok = (F.col("Samples") >= MIN_BASELINE_SAMPLES) & (F.col("Requests") >= GOLDEN_MIN_VOLUME)
    return evaluated.select(
        "OrgId", "ServiceName", "Hour", F.lit("latency").alias("Signal"), F.col("P95Ms").alias("Value"), threshold.alias("Threshold"),
        F.when(~ok, "skipped").when(F.col("P95Ms") > threshold, "breached").otherwise("healthy").alias("Status"),
        F.when(F.col("P95Ms") >= 4 * m, "critical").otherwise("warning").alias("Severity"),
    )


def error_rate_anomaly(spark: SparkSession, source, sensitivity: str = "normal") -> DataFrame:
    """Hours whose error rate breaks the robust baseline threshold."""
    checks = error_rate_checks(_evaluated(spark, source), sensitivity)
    return checks.filter(F.col("Status") == "breached").select(
        "OrgId", "ServiceName", "Hour", F.col("Value").alias("ErrorRate"), "Threshold", "Severity"
    )


def latency_anomaly(spark: SparkSession, source, sensitivity: str = "normal") -> DataFrame:
    """Hours whose p95 latency breaks the robust baseline threshold."""
    checks = latency_checks(_evaluated(spark, source), sensitivity)
    return checks.filter(F.col("Status") == "breached").select("OrgId", "ServiceName", "Hour", F.col("Value").alias("P95Ms"), "Threshold", "Severity")


def throughput_checks(spark: SparkSession, source) -> DataFrame:
    """Every hour after a service's first week, including hours without spans."""
    spans = spans_of(spark, source)
    hourly = hourly_golden_signals(spans)
    last_hour = spans.agg(C.hour_of(F.max("Timestamp")).alias("last"))
    first = with_scalars(hourly.groupBy("OrgId", "ServiceName").agg(F.min("Hour").alias("first")), last_hour)
    first = first.filter(F.col("first") + F.expr("INTERVAL 7 DAYS") <= F.col("last"))
    spine = first.select(
        "OrgId", "ServiceName",
        F.explode(F.sequence(F.col("first") + F.expr("INTERVAL 7 DAYS"), F.col("last"), F.expr("INTERVAL 1 HOUR"))).alias("Hour"),
    )
    base = baselines(hourly, spine)
    out = spine.join(hourly.select("OrgId", "ServiceName", "Hour", "Requests"), ["OrgId", "ServiceName", "Hour"], "left").join(
        base, ["OrgId", "ServiceName", "Hour"]
    )
    req = F.coalesce(F.col("Requests"), F.lit(0.0))
    ok = (F.col("Samples") >= THROUGHPUT_MIN_BASELINE_SAMPLES) & (F.col("RequestsMedian") >= THROUGHPUT_MIN_MEDIAN)
    return out.select(
        "OrgId", "ServiceName", "Hour", F.lit("throughput").alias("Signal"), req.alias("Value"), (F.col("RequestsMedian") * THROUGHPUT_OUTAGE_FRACTION).alias("Threshold"),
        F.when(~ok, "skipped").when(req < F.col("RequestsMedian") * THROUGHPUT_OUTAGE_FRACTION, "breached").otherwise("healthy").alias("Status"),
        F.lit("critical").alias("Severity"), "RequestsMedian",
    )


def throughput_outage(spark: SparkSession, source) -> DataFrame:
    """Hours where a service's traffic collapses below 5 % of its baseline median."""
    checks = throughput_checks(spark, source)
    return checks.filter(F.col("Status") == "breached").select("OrgId", "ServiceName", "Hour", F.col("Value").alias("Requests"), "RequestsMedian")


HALF_HOURS_PER_WEEK = 336
ERROR_SPIKE_MIN_COUNT = 10
SPIKE_MIN_ISSUE_AGE_HOURS = 24


def error_spike_checks(spark: SparkSession, source, sensitivity: str = "normal") -> DataFrame:
    """Per fingerprint and half-hour window with errors: the Poisson-style spike test
    of the window's count against the previous seven days."""
    _, ratio = SENSITIVITY[sensitivity]
    events = error_events(spans_of(spark, source))
    slot = F.floor(F.unix_seconds("Timestamp") / 1800).cast("long")
    counts = events.groupBy("OrgId", "FingerprintHash", "ServiceName", "DeploymentEnv", slot.alias("slot")).agg(F.count(F.lit(1)).alias("Count"))
    first = events.groupBy("OrgId", "FingerprintHash").agg(F.min("Timestamp").alias("FirstSeen"))
    w = Window.partitionBy("OrgId", "FingerprintHash", "ServiceName", "DeploymentEnv").orderBy("slot").rangeBetween(-HALF_HOURS_PER_WEEK, -1)
    with_base = counts.withColumn("BaselineTotal", F.coalesce(F.sum("Count").over(w), F.lit(0))).join(first, ["OrgId", "FingerprintHash"])
    lam = F.col("BaselineTotal") / float(HALF_HOURS_PER_WEEK)
    threshold = F.greatest(lam + F.greatest(3 * F.sqrt(lam), F.lit(float(ERROR_SPIKE_MIN_COUNT))), lam * (ratio * 2), F.lit(float(ERROR_SPIKE_MIN_COUNT)))
    window_end = F.timestamp_seconds((F.col("slot") + 1) * 1800)
    too_young = (F.unix_seconds(window_end) - F.unix_seconds("FirstSeen")) < SPIKE_MIN_ISSUE_AGE_HOURS * 3600
    skipped = (F.col("BaselineTotal") == 0) | too_young | (F.col("Count") < ERROR_SPIKE_MIN_COUNT)
    return with_base.select(
        "OrgId", "FingerprintHash", "ServiceName", "DeploymentEnv", F.timestamp_seconds(F.col("slot") * 1800).alias("WindowStart"),
        window_end.alias("WindowEnd"), "Count", lam.alias("Lambda"), threshold.alias("Threshold"),
        F.when(skipped, "skipped").when(F.col("Count") > threshold, "breached").otherwise("healthy").alias("Status"),
        F.when(F.col("Count") >= threshold * 3, "critical").otherwise("warning").alias("Severity"),
    )


def error_spike_detector(spark: SparkSession, source, sensitivity: str = "normal") -> DataFrame:
    """Spike evaluations of every error issue's half-hour windows."""
    return error_spike_checks(spark, source, sensitivity)


# Incident state machine: (breaches to open, healthy checks to resolve) per
# signal, with a one-hour cooldown after a resolve.
STATE_MACHINE = {"default": (2, 3), "throughput": (3, 1)}
COOLDOWN_SECONDS = 3600

_INCIDENT_SCHEMA = (
    "OrgId string, ServiceName string, Signal string, IncidentNo int, OpenedAt timestamp, ResolvedAt timestamp, "
    "Checks int, PeakValue double, Severity string"
)


def fold_incidents(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ordered hysteresis over one detector's checks (applyInPandas body)."""
    pdf = pdf.sort_values("Hour", kind="mergesort")
    signal = pdf["Signal"].iloc[0]
    to_open, to_resolve = STATE_MACHINE.get(signal, STATE_MACHINE["default"])
    breaches = healthy = 0
    open_inc = None
    last_resolved = None
    out = []
    n = 0
    for row in pdf.itertuples(index=False):
        now = row.Hour
        if row.Status == "skipped":
            if open_inc is not None:
                open_inc["Checks"] += 1
            continue
        if row.Status == "breached":
            breaches += 1
            healthy = 0
            if open_inc is not None:
                open_inc["Checks"] += 1
                open_inc["PeakValue"] = max(open_inc["PeakValue"], row.Value)
                if row.Severity == "critical":
                    open_inc["Severity"] = "critical"
                continue
            cooling = last_resolved is not None and (now - last_resolved).total_seconds() < COOLDOWN_SECONDS
            if breaches >= to_open and not cooling:
                n += 1
                open_inc = {"IncidentNo": n, "OpenedAt": now, "ResolvedAt": None, "Checks": 1, "PeakValue": row.Value, "Severity": row.Severity}
            continue
        healthy += 1
        breaches = 0
        if open_inc is not None:
            open_inc["Checks"] += 1
            if healthy >= to_resolve:
                open_inc["ResolvedAt"] = now
                out.append(open_inc)
                last_resolved = now
                open_inc = None
    if open_inc is not None:
        out.append(open_inc)
    keys = {"OrgId": pdf["OrgId"].iloc[0], "ServiceName": pdf["ServiceName"].iloc[0], "Signal": signal}
    frame = pd.DataFrame([{**keys, **o} for o in out], columns=["OrgId", "ServiceName", "Signal", "IncidentNo", "OpenedAt", "ResolvedAt", "Checks", "PeakValue", "Severity"])
    return frame


def anomaly_state_machine(spark: SparkSession, source, sensitivity: str = "normal") -> DataFrame:
    """Incidents folded from hourly error-rate, latency and throughput checks."""
    evaluated = _evaluated(spark, source)
    cols = ["OrgId", "ServiceName", "Hour", "Signal", "Value", "Status", "Severity"]
    checks = (
        error_rate_checks(evaluated, sensitivity).select(*cols)
        .unionByName(latency_checks(evaluated, sensitivity).select(*cols))
        .unionByName(throughput_checks(spark, source).select(*cols))
    )
    return incidents_from_checks(checks)


def incidents_from_checks(checks: DataFrame) -> DataFrame:
    """Fold (OrgId, ServiceName, Hour, Signal, Value, Status, Severity) checks
    into incidents, one ordered pass per service and signal."""
    ship_package(checks.sparkSession)
    return checks.groupBy("OrgId", "ServiceName", "Signal").applyInPandas(fold_incidents, _INCIDENT_SCHEMA)


ATTACH_WINDOW_SECONDS = 30 * 60
REOPEN_WINDOW_SECONDS = 6 * 3600
# The count an incident shows stops here; severity still follows every fingerprint.
SHOWN_FINGERPRINTS = 50
SPIKE_HEALTHY_TO_RESOLVE = 3

_CONSOLIDATED_SCHEMA = (
    "OrgId string, ServiceName string, DeploymentEnv string, IncidentNo int, FirstTriggeredAt timestamp, LastReopenedAt timestamp, "
    "ResolvedAt timestamp, Reopens int, Fingerprints int, Breaches int, Severity string"
)


def consolidate(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge co-occurring fingerprint breaches of one service and environment
    into incidents (applyInPandas body)."""
    pdf = pdf.sort_values(["WindowStart", "FingerprintHash"], kind="mergesort")
    incidents: list[dict] = []
    cur = None
    for row in pdf.itertuples(index=False):
        now = row.WindowStart
        if cur is not None and cur["ResolvedAt"] is None:
            quiet = (now - cur["LastBreach"]).total_seconds() / 1800 - 1
            if quiet >= SPIKE_HEALTHY_TO_RESOLVE:
                cur["ResolvedAt"] = cur["LastBreach"] + pd.Timedelta(seconds=1800 * (SPIKE_HEALTHY_TO_RESOLVE + 1))
        if cur is not None and cur["ResolvedAt"] is not None:
            if (now - cur["ResolvedAt"]).total_seconds() <= REOPEN_WINDOW_SECONDS:
                cur["ResolvedAt"] = None
                cur["LastReopenedAt"] = now
                cur["Reopens"] += 1
            else:
                cur = None
        if cur is not None:
            onset = max(cur["FirstTriggeredAt"], cur["LastReopenedAt"] or cur["FirstTriggeredAt"])
            tracked = row.FingerprintHash in cur["entries"]
            if not tracked and (now - onset).total_seconds() > ATTACH_WINDOW_SECONDS and now != cur["LastBreach"]:
                cur = None
        if cur is None:
            cur = {
                "FirstTriggeredAt": now, "LastReopenedAt": None, "ResolvedAt": None, "Reopens": 0, "entries": {},
                "Breaches": 0, "LastBreach": now, "IncidentNo": len(incidents) + 1,
            }
            incidents.append(cur)
        if row.FingerprintHash not in cur["entries"] or row.Severity == "critical":
            cur["entries"][row.FingerprintHash] = row.Severity
        cur["Breaches"] += 1
        cur["LastBreach"] = max(cur["LastBreach"], now)
    keys = {"OrgId": pdf["OrgId"].iloc[0], "ServiceName": pdf["ServiceName"].iloc[0], "DeploymentEnv": pdf["DeploymentEnv"].iloc[0]}
    rows = []
    for inc in incidents:
        sev = "critical" if "critical" in inc["entries"].values() else "warning"
        rows.append({
            **keys, "IncidentNo": inc["IncidentNo"], "FirstTriggeredAt": inc["FirstTriggeredAt"], "LastReopenedAt": inc["LastReopenedAt"],
            "ResolvedAt": inc["ResolvedAt"], "Reopens": inc["Reopens"], "Fingerprints": min(len(inc["entries"]), SHOWN_FINGERPRINTS), "Breaches": inc["Breaches"], "Severity": sev,
        })
    return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in _CONSOLIDATED_SCHEMA.split(", ")])


def incident_consolidation(spark: SparkSession, source, sensitivity: str = "normal") -> DataFrame:
    """Error-spike breaches merged into incidents per service and environment."""
    breaches = error_spike_checks(spark, source, sensitivity).filter(F.col("Status") == "breached").select(
        "OrgId", "ServiceName", "DeploymentEnv", "FingerprintHash", "WindowStart", "Severity"
    )
    return incidents_from_breaches(breaches)


def incidents_from_breaches(breaches: DataFrame) -> DataFrame:
    """Merge (OrgId, ServiceName, DeploymentEnv, FingerprintHash, WindowStart,
    Severity) breaches into incidents, one ordered pass per service and environment."""
    ship_package(breaches.sparkSession)
    return breaches.groupBy("OrgId", "ServiceName", "DeploymentEnv").applyInPandas(consolidate, _CONSOLIDATED_SCHEMA)


ROLLING_STEP_SECONDS = 300
ROLLING_WINDOW_SECONDS = 1800


def rolling_error_counts(spark: SparkSession, source, step_seconds: int = ROLLING_STEP_SECONDS, window_seconds: int = ROLLING_WINDOW_SECONDS) -> DataFrame:
    """Trailing error-span counts per service at fixed steps, zero-filled; point T covers [T - w, T)."""
    errors = spans_of(spark, source).filter(C.is_error()).select("OrgId", "ServiceName", F.unix_micros("Timestamp").alias("us"))
    step_us = step_seconds * 1_000_000
    per_step = errors.groupBy("OrgId", "ServiceName", (F.floor(F.col("us") / step_us) * step_us).cast("long").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    bounds = errors.agg(F.min("us").alias("lo"), F.max("us").alias("hi")).select(
        ((F.floor(F.col("lo") / step_us) + 1) * step_us).cast("long").alias("first_t"), (F.ceil(F.col("hi") / step_us) * step_us).cast("long").alias("last_t")
    )
    k = math.ceil(window_seconds / step_seconds)
    services = with_scalars(errors.select("OrgId", "ServiceName").distinct(), bounds)
    spine = services.select(
        "OrgId", "ServiceName", F.explode(F.sequence(F.col("first_t") - k * step_us, F.col("last_t"), F.lit(step_us))).alias("b"), "first_t"
    )
    filled = spine.join(per_step, ["OrgId", "ServiceName", "b"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy("OrgId", "ServiceName").orderBy("b").rowsBetween(-k, -1)
    out = filled.withColumn("Count", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long")).filter(F.col("b") >= F.col("first_t"))
    return out.select("OrgId", "ServiceName", F.timestamp_micros("b").alias("T"), "Count")


ERROR_SEVERITIES = ("error", "fatal", "critical")
LOG_STORM_MIN_ERRORS = 30


def log_volume_anomaly(spark: SparkSession, source) -> DataFrame:
    """Error logs per service, environment and hour against the matching hours of the week before.

    Rates are per minute. An hour is ``skipped`` with too few samples or errors,
    and ``breached`` above a threshold that follows the spread of the samples.
    """
    keys = ["OrgId", "ServiceName", "DeploymentEnv", "Hour"]
    hourly = tables(spark, source).logs.groupBy("OrgId", "ServiceName", C.deployment_env().alias("DeploymentEnv"), C.hour_of(C.log_time()).alias("Hour")).agg(
        F.count_if(F.lower("SeverityText").isin(*ERROR_SEVERITIES)).alias("ErrorLogs")
    )
    later = with_each_literal(hourly, BASELINE_LAGS, ["lag_hours"]).select(
        *keys[:3], (F.col("Hour") + F.make_dt_interval(hours=F.col("lag_hours"))).alias("Hour"), (F.col("ErrorLogs") / 60).alias("rate")
    )
    samples = hourly.join(later, keys, "left").groupBy(*keys).agg(F.first("ErrorLogs").alias("ErrorLogs"), F.array_sort(F.collect_list("rate")).alias("rates"))
    judged = samples.withColumn("Samples", F.size("rates")).withColumn("Median", _sorted_median(F.col("rates")))
    judged = judged.withColumn("off", F.array_sort(F.transform("rates", lambda x: F.abs(x - F.col("Median")))))
    m, spread = F.col("Median"), F.greatest(_sorted_median(F.col("off")) * MAD_TO_SIGMA, F.lit(0.5), 0.25 * F.col("Median"))
    judged = judged.withColumn("Threshold", F.when(F.col("Samples") > 0, F.greatest(m + 4 * spread, 2 * m, m + 0.5)))
    status = (
        F.when((F.col("Samples") < MIN_BASELINE_SAMPLES) | (F.col("ErrorLogs") < LOG_STORM_MIN_ERRORS), "skipped")
        .when(F.col("ErrorLogs") / 60 > F.col("Threshold"), "breached")
        .otherwise("healthy")
    )
    return judged.select(*keys, "ErrorLogs", "Samples", "Median", "Threshold", status.alias("Status"))
