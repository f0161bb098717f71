-- Robust hourly baselines per service: median and 1.4826 x median absolute
-- deviation of weighted requests, weighted error share and nearest-rank p95
-- over the same hour (and the hour either side) of the previous seven days.
WITH parsed AS (
    SELECT OrgId, ServiceName, time_bucket(INTERVAL 1 HOUR, Timestamp) AS Hour, Duration, StatusCode = 'Error' AS err,
           TRY_CAST(SpanAttributes['SampleRate'] AS DOUBLE) AS explicit,
           regexp_extract(
               regexp_extract(coalesce(TraceState, ''), '(?:^|,)\s*ot=([^,]*)', 1),
               '(?:^|;)th:([0-9a-fA-F]{1,14})(?:;|$)', 1
           ) AS th
    FROM spans
    WHERE SpanKind IN ('Server', 'Consumer') OR ParentSpanId = ''
), weighted AS (
    SELECT *,
           CASE
               WHEN explicit > 0 AND isfinite(explicit) THEN explicit
               WHEN th <> '' THEN 1.0 / (1.0 - CAST('0x' || th AS BIGINT) / pow(16, length(th)))
               ELSE 1.0
           END AS w
    FROM parsed
), hourly AS (
    SELECT OrgId, ServiceName, Hour,
           sum(w) AS Requests,
           coalesce(sum(w) FILTER (WHERE err), 0) / sum(w) AS ErrorRate,
           list_sort(list(Duration))[CAST(greatest(ceil(0.95 * count(*)), 1) AS BIGINT)] / 1e6 AS P95Ms
    FROM weighted
    GROUP BY OrgId, ServiceName, Hour
), lags AS (
    SELECT d * 24 - o AS lag_hours FROM range(1, 8) AS days(d), (VALUES (-1), (0), (1)) AS offs(o)
), samples AS (
    SELECT t.OrgId, t.ServiceName, t.Hour, s.Requests AS sr, s.ErrorRate AS se, s.P95Ms AS sp
    FROM hourly t
    JOIN lags ON true
    JOIN hourly s
      ON s.OrgId = t.OrgId AND s.ServiceName = t.ServiceName AND s.Hour = t.Hour - lags.lag_hours * INTERVAL 1 HOUR
), medians AS (
    SELECT OrgId, ServiceName, Hour, count(*) AS n, median(sr) AS mr, median(se) AS me, median(sp) AS mp
    FROM samples
    GROUP BY OrgId, ServiceName, Hour
), spreads AS (
    SELECT s.OrgId, s.ServiceName, s.Hour,
           median(abs(s.sr - m.mr)) AS dr, median(abs(s.se - m.me)) AS de, median(abs(s.sp - m.mp)) AS dp
    FROM samples s JOIN medians m USING (OrgId, ServiceName, Hour)
    GROUP BY s.OrgId, s.ServiceName, s.Hour
)
SELECT h.OrgId, h.ServiceName, h.Hour,
       CAST(coalesce(m.n, 0) AS INTEGER) AS Samples,
       m.mr AS RequestsMedian, 1.4826 * d.dr AS RequestsSigma,
       m.me AS ErrorRateMedian, 1.4826 * d.de AS ErrorRateSigma,
       m.mp AS P95Median, 1.4826 * d.dp AS P95Sigma
FROM hourly h
LEFT JOIN medians m USING (OrgId, ServiceName, Hour)
LEFT JOIN spreads d USING (OrgId, ServiceName, Hour)
