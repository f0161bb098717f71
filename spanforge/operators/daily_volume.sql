-- Daily rows per signal and daily distinct sessions per tenant.
WITH r AS (
  SELECT OrgId, 'traces' AS Signal, CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS Day FROM spans
  UNION ALL SELECT OrgId, 'logs', CAST(CASE WHEN Timestamp <= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN ObservedTimestamp ELSE Timestamp END AT TIME ZONE 'UTC' AS DATE) FROM logs
  UNION ALL SELECT OrgId, 'metrics', CAST(TimeUnix AT TIME ZONE 'UTC' AS DATE) FROM metric_points
  UNION ALL SELECT OrgId, 'metrics', CAST(TimeUnix AT TIME ZONE 'UTC' AS DATE) FROM histogram_points
)
SELECT OrgId, Signal, Day, count(*) AS Count FROM r GROUP BY ALL
UNION ALL
SELECT OrgId, 'sessions', CAST(StartTime AT TIME ZONE 'UTC' AS DATE), count(DISTINCT SessionId) FROM session_rows GROUP BY ALL
