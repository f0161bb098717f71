-- Logs with trace context per service and how many of those traces exist in the spans.
WITH known AS (SELECT DISTINCT OrgId, TraceId FROM spans)
SELECT l.OrgId, l.ServiceName, count(*) AS Logs,
       count(*) FILTER (WHERE l.TraceId <> '') AS WithTrace,
       count(*) FILTER (WHERE l.SpanId <> '') AS WithSpan,
       count(*) FILTER (WHERE l.TraceId <> '' AND k.TraceId IS NOT NULL) AS Linked,
       CASE WHEN WithTrace = 0 THEN NULL ELSE (WithTrace - Linked) / WithTrace END AS GapRate
FROM logs l LEFT JOIN known k ON k.OrgId = l.OrgId AND k.TraceId = l.TraceId
GROUP BY ALL
