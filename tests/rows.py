"""Build small tables for tests with the real table schemas and defaults."""

import datetime as dt
import os

from spanforge.sources.tables import Tables

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


SPAN_DEFAULTS = {
    "OrgId": "org_a", "Timestamp": BASE, "TraceId": "t1", "SpanId": "s1", "ParentSpanId": "", "TraceState": "",
    "SpanName": "op", "SpanKind": "Server", "ServiceName": "svc", "ResourceAttributes": {}, "ScopeName": "", "ScopeVersion": "",
    "Duration": 1_000_000, "StatusCode": "Unset", "StatusMessage": "", "SpanAttributes": {}, "EventsTimestamp": [], "EventsName": [],
    "EventsAttributes": [], "LinksTraceId": [], "LinksSpanId": [],
}
LOG_DEFAULTS = {
    "OrgId": "org_a", "Timestamp": BASE, "ObservedTimestamp": BASE, "TraceId": "", "SpanId": "", "TraceFlags": 0, "SeverityText": "INFO",
    "SeverityNumber": 9, "ServiceName": "svc", "Body": "", "ResourceAttributes": {}, "ScopeName": "", "LogAttributes": {},
}
EVENT_DEFAULTS = {
    "OrgId": "org_a", "SessionId": "sess", "Timestamp": BASE, "Seq": 0, "Type": "navigation", "Url": "https://shop.example/", "Level": "",
    "Message": "", "NetStatus": 0, "TraceId": "", "Attributes": {},
}
POINT_DEFAULTS = {
    "OrgId": "org_a", "MetricType": "sum", "ServiceName": "svc", "MetricName": "requests", "MetricUnit": "1", "Attributes": {},
    "ResourceAttributes": {}, "StartTimeUnix": BASE, "TimeUnix": BASE, "Value": 0.0, "IsMonotonic": True, "AggregationTemporality": 2,
}


def _frame(spark, data_root, table, defaults, rows):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")).schema
    full = [tuple({**defaults, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def tables_of(spark, data_root, spans=None, logs=None, events=None, points=None, **frames):
    built = dict(frames)
    if spans is not None:
        built["spans"] = _frame(spark, data_root, "spans", SPAN_DEFAULTS, spans)
    if logs is not None:
        built["logs"] = _frame(spark, data_root, "logs", LOG_DEFAULTS, logs)
    if events is not None:
        built["session_events"] = _frame(spark, data_root, "session_events", EVENT_DEFAULTS, events)
    if points is not None:
        built["metric_points"] = _frame(spark, data_root, "metric_points", POINT_DEFAULTS, points)
    return Tables(spark, None, built)
