-- Sampling weight of every span row: a finite SampleRate attribute above zero,
-- else the ot=...th:<hex> rejection threshold of the trace state, else 1.
WITH parsed AS (
    SELECT OrgId, TraceId, SpanId, Timestamp,
           TRY_CAST(SpanAttributes['SampleRate'] AS DOUBLE) AS explicit,
           regexp_extract(
               regexp_extract(coalesce(TraceState, ''), '(?:^|,)\s*ot=([^,]*)', 1),
               '(?:^|;)th:([0-9a-fA-F]{1,14})(?:;|$)', 1
           ) AS th
    FROM spans
)
SELECT OrgId, TraceId, SpanId, Timestamp,
       CASE
           WHEN explicit > 0 AND isfinite(explicit) THEN explicit
           WHEN th <> '' THEN 1.0 / (1.0 - CAST('0x' || th AS BIGINT) / pow(16, length(th)))
           ELSE 1.0
       END AS SampleRate
FROM parsed
