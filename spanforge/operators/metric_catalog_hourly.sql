-- Hourly catalog of metric names over gauge/sum points and histogram points.
WITH pts AS (
  SELECT OrgId, ServiceName, MetricName, MetricType, MetricUnit, TimeUnix, IsMonotonic FROM metric_points
  UNION ALL
  SELECT OrgId, ServiceName, MetricName, 'histogram', MetricUnit, TimeUnix, false FROM histogram_points
)
SELECT OrgId, ServiceName, MetricName, MetricType, MetricUnit, date_trunc('hour', TimeUnix AT TIME ZONE 'UTC') AS Hour,
       count(*) AS Points, bool_or(IsMonotonic) AS IsMonotonic, max(TimeUnix AT TIME ZONE 'UTC') AS LastSeen
FROM pts
GROUP BY ALL
