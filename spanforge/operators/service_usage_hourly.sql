-- Rows and stored bytes per tenant, service, signal and hour.
WITH u AS (
  SELECT OrgId, ServiceName, 'traces' AS Signal, date_trunc('hour', Timestamp AT TIME ZONE 'UTC') AS Hour,
         octet_length(encode(SpanName)) + octet_length(encode(StatusMessage)) + 200 AS b FROM spans
  UNION ALL
  SELECT OrgId, ServiceName, 'logs', date_trunc('hour', CASE WHEN Timestamp <= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN ObservedTimestamp ELSE Timestamp END AT TIME ZONE 'UTC'),
         octet_length(encode(Body)) + 200 FROM logs
  UNION ALL
  SELECT OrgId, ServiceName, 'metrics', date_trunc('hour', TimeUnix AT TIME ZONE 'UTC'), octet_length(encode(MetricName)) + 100 FROM metric_points
  UNION ALL
  SELECT OrgId, ServiceName, 'metrics', date_trunc('hour', TimeUnix AT TIME ZONE 'UTC'), octet_length(encode(MetricName)) + 100 FROM histogram_points
)
SELECT OrgId, ServiceName, Signal, Hour, count(*) AS Rows, sum(b) AS Bytes
FROM u
GROUP BY ALL
