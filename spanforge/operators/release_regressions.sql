WITH named AS (
  SELECT *,
    coalesce(nullif(ResourceAttributes['deployment.environment.name'], ''), nullif(ResourceAttributes['deployment.environment'], ''), '') AS DeploymentEnv,
    ResourceAttributes['deployment.commit_sha'] AS Release,
    coalesce(nullif(SpanAttributes['http.response.status_code'], ''), SpanAttributes['http.status_code']) AS http,
    list_position(EventsName, 'exception') AS thrown
  FROM spans
  WHERE coalesce(ResourceAttributes['deployment.commit_sha'], '') <> ''
), weights AS (
  SELECT *, TRY_CAST(SpanAttributes['SampleRate'] AS DOUBLE) AS explicit,
    regexp_extract(regexp_extract(TraceState, '(?:^|,)\s*ot=([^,]*)', 1), '(?:^|;)th:([0-9a-fA-F]{1,14})(?:;|$)', 1) AS th
  FROM named
  WHERE SpanKind IN ('Server', 'Consumer') OR ParentSpanId = ''
), entries AS (
  SELECT *, CASE
      WHEN explicit > 0 AND isfinite(explicit) THEN explicit
      WHEN th <> '' THEN pow(16, length(th)) / (pow(16, length(th)) - CAST('0x' || th AS BIGINT))
      ELSE 1 END AS w
  FROM weights
), releases AS (
  SELECT OrgId, ServiceName, DeploymentEnv, Release, min(Timestamp) AS FirstSeen, count(*) AS SpanCount,
    coalesce(sum(w) FILTER (StatusCode = 'Error'), 0) / sum(w) AS ErrorRate, quantile_cont(Duration, 0.95) / 1e6 AS P95Ms
  FROM entries GROUP BY ALL
), compared AS (
  SELECT *, lag(Release) OVER o AS PreviousRelease, lag(ErrorRate) OVER o AS e, lag(P95Ms) OVER o AS p, row_number() OVER o AS n
  FROM releases WINDOW o AS (PARTITION BY OrgId, ServiceName, DeploymentEnv ORDER BY FirstSeen, Release)
), failed AS (
  SELECT DISTINCT OrgId, ServiceName, DeploymentEnv, Release, EventsAttributes[thrown]['exception.type'] AS ErrorType
  FROM named
  WHERE StatusCode = 'Error' AND thrown > 0 AND coalesce(EventsAttributes[thrown]['exception.type'], '') <> ''
), fresh AS (
  SELECT OrgId, ServiceName, DeploymentEnv, ErrorType, min(n) AS n
  FROM failed JOIN compared USING (OrgId, ServiceName, DeploymentEnv, Release) GROUP BY ALL
)
SELECT OrgId, ServiceName, DeploymentEnv, Release, FirstSeen, PreviousRelease, SpanCount, ErrorRate, P95Ms,
  coalesce(e > 0 AND ErrorRate > 1.5 * e, false) AS ErrorRateUp,
  coalesce(p > 0 AND P95Ms > 2 * p, false) AS LatencyUp,
  CASE WHEN n = 1 THEN []::VARCHAR[] ELSE coalesce((
    SELECT list(ErrorType ORDER BY ErrorType) FROM fresh f
    WHERE f.OrgId = c.OrgId AND f.ServiceName = c.ServiceName AND f.DeploymentEnv = c.DeploymentEnv AND f.n = c.n
  ), []::VARCHAR[]) END AS NewErrorTypes
FROM compared c
