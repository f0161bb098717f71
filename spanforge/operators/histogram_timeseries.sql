-- Histogram points per hour: point count, summed count and sum, mean, min and max.
SELECT OrgId, MetricName, ServiceName, date_trunc('hour', TimeUnix AT TIME ZONE 'UTC') AS Bucket,
       count(*) AS Points, sum(Count) AS TotalCount, sum(Sum) AS TotalSum,
       CASE WHEN sum(Count) = 0 THEN 0 ELSE sum(Sum) / sum(Count) END AS Avg,
       min(Min) AS Min, max(Max) AS Max
FROM histogram_points
GROUP BY ALL
