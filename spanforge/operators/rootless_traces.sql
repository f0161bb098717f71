-- Traces without a root row (no row with ParentSpanId ''), per service of the trace's earliest row.
WITH per_trace AS (
    SELECT OrgId, TraceId,
           coalesce(bool_or(ParentSpanId = ''), false) AS has_root,
           arg_min(ServiceName, (Timestamp, SpanId)) AS FirstService
    FROM spans
    GROUP BY OrgId, TraceId
)
SELECT OrgId, FirstService,
       count(*) FILTER (WHERE NOT has_root) AS Traces,
       count(*) AS TotalTraces,
       count(*) FILTER (WHERE NOT has_root) / count(*) AS RootlessRate,
       list_slice(list_sort(list(TraceId) FILTER (WHERE NOT has_root)), 1, 3) AS SampleTraceIds
FROM per_trace
GROUP BY OrgId, FirstService
HAVING count(*) FILTER (WHERE NOT has_root) > 0
