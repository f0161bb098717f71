-- Error logs divided by weighted entry spans per tenant, service and hour, where both exist and the divisor is not zero.
WITH a AS (
    SELECT OrgId, ServiceName,
           time_bucket(INTERVAL 1 HOUR, CASE WHEN Timestamp <= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN ObservedTimestamp ELSE Timestamp END) AS Hour,
           count(*) AS A
    FROM logs
    WHERE SeverityText IN ('ERROR', 'FATAL')
    GROUP BY ALL
), parsed AS (
    SELECT OrgId, ServiceName, Timestamp,
           TRY_CAST(SpanAttributes['SampleRate'] AS DOUBLE) AS explicit,
           regexp_extract(
               regexp_extract(coalesce(TraceState, ''), '(?:^|,)\s*ot=([^,]*)', 1),
               '(?:^|;)th:([0-9a-fA-F]{1,14})(?:;|$)', 1
           ) AS th
    FROM spans
    WHERE SpanKind IN ('Server', 'Consumer') OR ParentSpanId = ''
), b AS (
    SELECT OrgId, ServiceName, time_bucket(INTERVAL 1 HOUR, Timestamp) AS Hour,
           sum(CASE
                   WHEN explicit > 0 AND isfinite(explicit) THEN explicit
                   WHEN th <> '' THEN 1.0 / (1.0 - CAST('0x' || th AS BIGINT) / pow(16, length(th)))
                   ELSE 1.0
               END) AS B
    FROM parsed
    GROUP BY ALL
)
SELECT a.OrgId, a.ServiceName, a.Hour, a.A, b.B, a.A / b.B AS Value
FROM a JOIN b ON a.OrgId = b.OrgId AND a.ServiceName = b.ServiceName AND a.Hour = b.Hour
WHERE b.B <> 0
