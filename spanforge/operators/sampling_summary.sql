-- Traced and estimated entry-span rates per service over the whole covered period.
WITH parsed AS (
    SELECT OrgId, ServiceName, SpanKind, ParentSpanId,
           TRY_CAST(SpanAttributes['SampleRate'] AS DOUBLE) AS explicit,
           regexp_extract(
               regexp_extract(coalesce(TraceState, ''), '(?:^|,)\s*ot=([^,]*)', 1),
               '(?:^|;)th:([0-9a-fA-F]{1,14})(?:;|$)', 1
           ) AS th
    FROM spans
), weighted AS (
    SELECT OrgId, ServiceName,
           CASE
               WHEN explicit > 0 AND isfinite(explicit) THEN explicit
               WHEN th <> '' THEN 1.0 / (1.0 - CAST('0x' || th AS BIGINT) / pow(16, length(th)))
               ELSE 1.0
           END AS w
    FROM parsed
    WHERE SpanKind IN ('Server', 'Consumer') OR ParentSpanId = ''
), period AS (
    SELECT (epoch_us(max(Timestamp)) - epoch_us(min(Timestamp))) / 1e6 AS seconds FROM spans
)
SELECT OrgId, ServiceName,
       count(*) AS SpanCount,
       sum(w) AS EstimatedCount,
       count(*) / (SELECT seconds FROM period) AS TracedPerSecond,
       sum(w) / (SELECT seconds FROM period) AS EstimatedPerSecond,
       sum(w) / count(*) AS MeanWeight,
       bool_or(w > 1) AS HasSampling
FROM weighted
GROUP BY OrgId, ServiceName
