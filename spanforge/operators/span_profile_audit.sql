-- Instrumentation profile per service.
SELECT OrgId, ServiceName, count(*) AS Spans, list_sort(list_distinct(list(SpanKind))) AS Kinds,
       count(*) FILTER (WHERE coalesce(nullif(ResourceAttributes['deployment.environment.name'], ''), nullif(ResourceAttributes['deployment.environment'], ''), '') = '') AS MissingEnv,
       count(DISTINCT SpanName) AS DistinctNames,
       count(*) FILTER (WHERE StatusCode NOT IN ('Unset', 'Ok', 'Error')) AS BadStatus,
       count(*) FILTER (WHERE SpanKind NOT IN ('Internal', 'Server', 'Client', 'Producer', 'Consumer')) AS BadKind,
       count(*) FILTER (WHERE SpanKind IN ('Server', 'Consumer')) AS EntrySpans
FROM spans
GROUP BY ALL
