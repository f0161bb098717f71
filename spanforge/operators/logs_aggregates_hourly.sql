-- Hourly log counts and byte estimate per tenant, service, severity and environment.
SELECT OrgId,
       date_trunc('hour', CASE WHEN Timestamp <= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN ObservedTimestamp ELSE Timestamp END AT TIME ZONE 'UTC') AS Hour,
       ServiceName, SeverityText,
       coalesce(nullif(ResourceAttributes['deployment.environment.name'], ''), nullif(ResourceAttributes['deployment.environment'], ''), '') AS DeploymentEnv,
       count(*) AS LogCount,
       sum(octet_length(encode(Body)) + 200) AS Bytes
FROM logs
GROUP BY ALL
