-- Apdex per service and hour over entry spans with T = 500 ms.
SELECT OrgId, ServiceName, date_trunc('hour', Timestamp AT TIME ZONE 'UTC') AS Bucket, count(*) AS Total,
       count(*) FILTER (WHERE StatusCode <> 'Error' AND Duration < 500e6) AS Satisfied,
       count(*) FILTER (WHERE StatusCode <> 'Error' AND Duration >= 500e6 AND Duration < 2000e6) AS Tolerating,
       round((Satisfied + Tolerating / 2) / Total, 4) AS Apdex
FROM spans
WHERE SpanKind IN ('Server', 'Consumer') OR ParentSpanId = ''
GROUP BY ALL
