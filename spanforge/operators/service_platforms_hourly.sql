-- Hourly hosting platform facts per service from resource attributes.
WITH r AS (
  SELECT OrgId, date_trunc('hour', Timestamp AT TIME ZONE 'UTC') AS Hour, ServiceName,
         coalesce(ResourceAttributes['k8s.namespace.name'], '') AS K8sNamespace,
         coalesce(ResourceAttributes['k8s.deployment.name'], '') AS K8sDeployment,
         coalesce(ResourceAttributes['cloud.provider'], '') AS CloudProvider,
         coalesce(ResourceAttributes['telemetry.sdk.language'], '') AS SdkLanguage,
         coalesce(ResourceAttributes['process.runtime.name'], '') AS RuntimeName,
         coalesce(ResourceAttributes['k8s.pod.name'], '') AS pod,
         coalesce(ResourceAttributes['host.name'], '') AS host
  FROM spans
)
SELECT OrgId, Hour, ServiceName,
       CASE WHEN K8sDeployment <> '' OR pod <> '' THEN 'kubernetes' WHEN CloudProvider <> '' THEN 'cloud'
            WHEN host <> '' THEN 'host' ELSE 'unknown' END AS Platform,
       K8sNamespace, K8sDeployment, CloudProvider, SdkLanguage, RuntimeName, count(*) AS SpanCount
FROM r
GROUP BY ALL
