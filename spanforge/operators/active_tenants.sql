-- Tenants with a span or log row in the last 24 hours before the newest span.
WITH signal_rows AS (
    SELECT OrgId, Timestamp, true AS is_span, StatusCode = 'Error' AS err FROM spans
    UNION ALL
    SELECT OrgId, Timestamp, false AS is_span, false AS err FROM logs
), recent AS (
    SELECT *, Timestamp >= (SELECT max(Timestamp) FROM spans) - INTERVAL 24 HOURS AS since
    FROM signal_rows
)
SELECT OrgId,
       coalesce(bool_or(since AND is_span), false) AS HasSpans,
       coalesce(bool_or(since AND NOT is_span), false) AS HasLogs,
       coalesce(bool_or(since AND err), false) AS HasErrors,
       max(Timestamp) AS LastSeen
FROM recent
GROUP BY OrgId
HAVING bool_or(since)
