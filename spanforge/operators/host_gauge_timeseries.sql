-- CPU and memory utilisation per host and five-minute bucket.
SELECT OrgId, ResourceAttributes['host.name'] AS Host, MetricName,
       to_timestamp(floor(epoch(TimeUnix) / 300) * 300) AT TIME ZONE 'UTC' AS Bucket,
       avg(Value) AS Avg, max(Value) AS Max, count(*) AS Points
FROM metric_points
WHERE MetricName IN ('system.cpu.utilization', 'system.memory.utilization')
  AND coalesce(ResourceAttributes['host.name'], '') <> '' AND (isfinite(Value) OR isinf(Value))
GROUP BY ALL
