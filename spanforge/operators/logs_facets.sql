-- Log facet counts per tenant: severity, service, environment and namespace, top 500 values each.
WITH facets AS (
    SELECT OrgId, 'severity' AS FacetType, SeverityText AS Value FROM logs
    UNION ALL
    SELECT OrgId, 'service', ServiceName FROM logs
    UNION ALL
    SELECT OrgId, 'environment',
           coalesce(nullif(ResourceAttributes['deployment.environment.name'], ''), nullif(ResourceAttributes['deployment.environment'], ''), '')
    FROM logs
    UNION ALL
    SELECT OrgId, 'namespace', coalesce(ResourceAttributes['service.namespace'], '') FROM logs
), counts AS (
    SELECT OrgId, FacetType, Value, count(*) AS Count
    FROM facets
    WHERE Value <> ''
    GROUP BY OrgId, FacetType, Value
)
SELECT OrgId, FacetType, Value, Count
FROM counts
QUALIFY row_number() OVER (PARTITION BY OrgId, FacetType ORDER BY Count DESC, Value ASC) <= 500
